"""Parquet star-schema storage with all-or-nothing publication.

Parquet has no multi-table transaction, and overwriting a table destroys the
old data before any check has run. A writer therefore puts what it adds into
a fresh version folder, checks it, and only then publishes the version by a numbered
commit (:mod:`commits`). Readers resolve the newest published version
once and read every table from it, so they never see a half-written or
rejected load. Of several writers that build on the same version, one
publishes; the others find out and build on its version instead.

A version lists the folders that each of its tables consists of. A full load has one folder per table; an
append adds a folder with the new rows and shares all others with the version before.

Layout under ``root``::

    versions/<version>/<table>.parquet   rows that this version brought
    versions/<version>/_tables.json      the folders of each table
    versions/<version>/_checks.parquet   the check rows of that load
    _commits/<number>.json               published versions, in order
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from starledger.schemas import STAR_SCHEMAS, STAR_TABLES
from starledger.sources.commits import CommitLog, read_json, write_json

TABLE_LIST = "_tables.json"


def table_path(directory: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{directory.rstrip('/')}/{name}.parquet"


def table_folders(spark: SparkSession, directory: str) -> dict[str, list[str]]:
    """The folders of each table of a warehouse version; empty for a folder that simply holds its tables."""
    listed = read_json(spark, f"{directory.rstrip('/')}/{TABLE_LIST}") or {}
    root = directory.rstrip("/").rpartition("/versions/")[0]
    return {name: [part if ":" in part or part.startswith("/") else f"{root}/{part}" for part in parts] for name, parts in listed.items()}


def read_tables(spark: SparkSession, directory: str, names: list[str]) -> dict[str, DataFrame]:
    """Lazily open the named Parquet tables of ``directory``, a warehouse version or any folder of tables."""
    folders = table_folders(spark, directory)
    return {n: spark.read.parquet(*folders.get(n, [table_path(directory, n)])) for n in names}


def read_star(spark: SparkSession, directory: str) -> dict[str, DataFrame]:
    """The five star tables stored in ``directory``."""
    return read_tables(spark, directory, STAR_TABLES)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``, matching columns by name.

    Missing columns are an error rather than silently shifted data.
    """
    spark = df.sparkSession
    try:
        target = spark.read.parquet(path).columns
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        target = df.columns
    missing = [c for c in target if c not in df.columns]
    if missing:
        raise ValueError(f"cannot append to {path}: missing columns {missing}")
    df.select(*target).write.mode("append").parquet(path)


def declare_star(spark: SparkSession, directory: str) -> dict[str, DataFrame]:
    """Create the five star tables, empty and typed, where they do not exist yet."""
    out = {}
    for name in STAR_TABLES:
        path = table_path(directory, name)
        try:
            out[name] = spark.read.parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            spark.createDataFrame([], STAR_SCHEMAS[name]).write.parquet(path)
            out[name] = spark.read.parquet(path)
    return out


class Warehouse:
    """A versioned star schema rooted at ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_commits")
        self._written: dict[str, list[str]] = defaultdict(list)

    def new_version(self) -> str:
        """A new, never-published version id that sorts by creation time."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def version_dir(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def write_table(self, version: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of ``version`` and return it read back.

        A version folder is only ever written once, so a rerun can never
        append duplicate rows; reading back cuts the lineage of what follows.
        """
        path = table_path(self.version_dir(version), name)
        df.write.mode("errorifexists").parquet(path)
        self._written[version].append(name)
        return self.spark.read.parquet(path)

    def publish(self, version: str, after: int | None = None, shared: dict[str, list[str]] | None = None) -> bool:
        """Make ``version`` the one readers see.

        Its tables are those written for it, joined to the ``shared`` folders of earlier versions. A version that builds on commit
        ``after`` is published only as the next one: False means that another writer was first. Without
        ``after`` the version replaces whatever is there.
        """
        tables = {name: [part.removeprefix(f"{self.root}/") for part in parts] for name, parts in (shared or {}).items()}
        for name in self._written[version]:
            tables.setdefault(name, []).append(f"versions/{version}/{name}.parquet")
        write_json(self.spark, f"{self.version_dir(version)}/{TABLE_LIST}", tables)
        entry = {"version": version, "published_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        if after is not None:
            return self.log.add(after + 1, entry)
        while not self.log.add(self.log.newest()[0] + 1, entry):
            pass
        return True

    def published(self) -> tuple[int, str | None]:
        """Number of the newest commit and its version; 0 and None when nothing was ever published."""
        number, entry = self.log.newest()
        return number, entry["version"] if entry else None

    def published_version(self) -> str | None:
        """The newest published version, or None when nothing was ever published."""
        return self.published()[1]

    def published_dir(self) -> str:
        """Folder of the newest published version."""
        version = self.published_version()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return self.version_dir(version)

    def read_published(self, names: list[str] | None = None) -> dict[str, DataFrame]:
        """Tables of the newest published version (the five star tables by default)."""
        return read_tables(self.spark, self.published_dir(), names or STAR_TABLES)
