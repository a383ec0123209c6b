"""Reading and writing order-line extracts.

The raw export is a Latin-1 CSV with a header. Columns are found by their header
names, whatever order a tool writes them in, and are read with explicit types:
inferring them would turn postal codes into numbers and lose their leading
zeros. Only empty fields are null; the text ``NA`` is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starledger.schemas import CLEAN_EXTRACT_SCHEMA, CSV_HEADER, EXTRACT_COLUMNS, RAW_EXTRACT_SCHEMA
from starledger.sources.csv_records import read_csv_records

# Spark's name for the Latin-1 character set.
LATIN_1 = "ISO-8859-1"
# Lines in one file of the clean CSV. A file whose fields may hold line breaks is read by one task.
CLEAN_FILE_LINES = 1_000_000


def csv_options(encoding: str, multi_line: bool) -> dict[str, object]:
    """How all CSV extracts are read. A file whose header differs from the schema fails, and so does a bad record."""
    return {
        "header": True,
        "encoding": encoding,
        "quote": '"',
        "escape": '"',
        "mode": "FAILFAST",
        "multiLine": multi_line,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "enforceSchema": False,
    }


def raw_header_schema(header: list[str] | None = None) -> StructType:
    """The raw extract's types under the export's header names (``Order ID``, ...), in the order of ``header``.

    A header may leave out ``Discount``; columns of other names are read as text and not used.
    """
    types = {h: RAW_EXTRACT_SCHEMA[name].dataType for h, name in CSV_HEADER.items()}
    header = header or list(types)
    missing = [h for h in types if h not in header and h != "Discount"]
    if missing:
        raise ValueError(f"the export has no column {', '.join(missing)}")
    return StructType([StructField(h, types.get(h, StringType()), True) for h in header])


def read_header(spark: SparkSession, path: str, encoding: str = LATIN_1) -> list[str]:
    """Column names in the first line of the export at ``path``; of one file, if it is a folder."""
    return spark.read.options(**csv_options(encoding, False)).csv(path).columns


def with_extract_names(df: DataFrame) -> DataFrame:
    """The snake_case extract columns from the export's header columns; an absent discount is 0."""
    return df.select(*[(F.col(f"`{h}`") if h in df.columns else F.lit(0).cast(RAW_EXTRACT_SCHEMA[n].dataType)).alias(n) for h, n in CSV_HEADER.items()])


def read_raw_csv(spark: SparkSession, path: str, encoding: str = LATIN_1) -> DataFrame:
    """Read the raw export (header names such as ``Order ID``) as snake_case text columns.

    Dates and postal codes stay text; money is read as exact decimals. A malformed record fails the read, and
    so does a folder whose files order their columns differently. A large file is split among tasks, though its fields may hold
    line breaks.
    """
    header = read_header(spark, path, encoding)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in raw_header_schema(header))
    options = {name: str(value) for name, value in csv_options(encoding, False).items() if name not in ("header", "enforceSchema", "encoding", "multiLine")}
    records = read_csv_records(spark, path, header, encoding)
    return with_extract_names(records.select(F.from_csv("record", schema, options).alias("r")).select("r.*"))


# The clean CSV writes a null as an empty field and an empty string as "".
# Reading with a null marker that cannot occur in text keeps the two apart.
_NO_NULL_MARKER = "\u0000"


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean extract written by :func:`write_clean_csv` (UTF-8, ISO dates).

    An empty field is null and a quoted empty field is an empty string, so
    the round trip keeps text exactly, line breaks included.
    """
    reader = spark.read.schema(CLEAN_EXTRACT_SCHEMA).options(**csv_options("UTF-8", True))
    return reader.option("dateFormat", "yyyy-MM-dd").option("nullValue", _NO_NULL_MARKER).csv(path)


def write_clean_csv(lines: DataFrame, path: str) -> None:
    """Write clean lines as UTF-8 CSV files of bounded length, with a header, ISO dates and no index column."""
    (
        lines.select(*EXTRACT_COLUMNS)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", CLEAN_FILE_LINES)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(path)
    )
