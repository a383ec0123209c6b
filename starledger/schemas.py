"""Table layouts of the order-line extract and of the sales star schema.

Spark does not enforce keys, NOT NULL or VARCHAR widths on Parquet tables, so
these declarations double as the inputs of the data-quality checks in
:mod:`starledger.operators.quality`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY_STAGING = DecimalType(18, 6)
MONEY = DecimalType(12, 2)
RATE = DecimalType(5, 2)

# Header of the raw CSV export and the snake_case name each column takes.
CSV_HEADER = {
    "Row ID": "row_id",
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "Country": "country",
    "City": "city",
    "State": "state",
    "Postal Code": "postal_code",
    "Region": "region",
    "Product ID": "product_id",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product_name",
    "Sales": "sales",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
}

EXTRACT_COLUMNS = list(CSV_HEADER.values())

TEXT_COLUMNS = [
    "order_id",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
]


def _fields(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# Raw order lines as exported: dates and postal codes are text so that nothing
# is lost to type inference (a postal code read as a number loses its zeros).
RAW_EXTRACT_SCHEMA = _fields(
    [
        ("row_id", LongType()),
        ("order_id", StringType()),
        ("order_date", StringType()),
        ("ship_date", StringType()),
        ("ship_mode", StringType()),
        ("customer_id", StringType()),
        ("customer_name", StringType()),
        ("segment", StringType()),
        ("country", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("postal_code", StringType()),
        ("region", StringType()),
        ("product_id", StringType()),
        ("category", StringType()),
        ("sub_category", StringType()),
        ("product_name", StringType()),
        ("sales", MONEY_STAGING),
        ("quantity", IntegerType()),
        ("discount", MONEY_STAGING),
        ("profit", MONEY_STAGING),
    ]
)

# The raw extract as stored in Parquet: money is a double there.
RAW_PARQUET_MONEY = DoubleType()

# Cleaned order lines: real dates, padded postal codes, exact money.
CLEAN_EXTRACT_SCHEMA = _fields(
    [
        ("row_id", LongType()),
        ("order_id", StringType()),
        ("order_date", DateType()),
        ("ship_date", DateType()),
        ("ship_mode", StringType()),
        ("customer_id", StringType()),
        ("customer_name", StringType()),
        ("segment", StringType()),
        ("country", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("postal_code", StringType()),
        ("region", StringType()),
        ("product_id", StringType()),
        ("category", StringType()),
        ("sub_category", StringType()),
        ("product_name", StringType()),
        ("sales", MONEY_STAGING),
        ("quantity", IntegerType()),
        ("discount", MONEY_STAGING),
        ("profit", MONEY_STAGING),
    ]
)

DIM_DATE_SCHEMA = _fields(
    [
        ("date_id", IntegerType()),
        ("full_date", DateType()),
        ("year", IntegerType()),
        ("quarter", IntegerType()),
        ("month", IntegerType()),
        ("month_name", StringType()),
        ("day", IntegerType()),
        ("day_of_week", StringType()),
        ("is_weekend", BooleanType()),
    ]
)

DIM_CUSTOMER_SCHEMA = _fields(
    [("customer_id", StringType()), ("customer_name", StringType()), ("segment", StringType())]
)

DIM_PRODUCT_SCHEMA = _fields(
    [
        ("product_id", StringType()),
        ("product_name", StringType()),
        ("category", StringType()),
        ("sub_category", StringType()),
    ]
)

DIM_REGION_SCHEMA = _fields(
    [
        ("region_id", IntegerType()),
        ("region", StringType()),
        ("state", StringType()),
        ("city", StringType()),
        ("postal_code", StringType()),
        ("country", StringType()),
    ]
)

FACT_SALES_SCHEMA = _fields(
    [
        ("sales_id", LongType()),
        ("order_id", StringType()),
        ("date_id", IntegerType()),
        ("customer_id", StringType()),
        ("product_id", StringType()),
        ("region_id", IntegerType()),
        ("ship_mode", StringType()),
        ("sales_amount", MONEY),
        ("quantity", IntegerType()),
        ("discount", RATE),
        ("profit", MONEY),
    ]
)

STAR_TABLES = ["dim_date", "dim_customer", "dim_product", "dim_region", "fact_sales"]

STAR_SCHEMAS = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_region": DIM_REGION_SCHEMA,
    "fact_sales": FACT_SALES_SCHEMA,
}

# Primary key of each star table.
PRIMARY_KEYS = {
    "dim_date": "date_id",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_region": "region_id",
    "fact_sales": "sales_id",
}

# Fact column -> (dimension table, dimension key).
FOREIGN_KEYS = {
    "date_id": ("dim_date", "date_id"),
    "customer_id": ("dim_customer", "customer_id"),
    "product_id": ("dim_product", "product_id"),
    "region_id": ("dim_region", "region_id"),
}

# Columns of the star that may hold nulls; every other column is NOT NULL.
NULLABLE_COLUMNS = {
    "dim_region": {"postal_code"},
    "fact_sales": {"ship_mode", "discount"},
}


def not_null_columns(table: str) -> list[str]:
    """Columns of ``table`` that the warehouse declares NOT NULL."""
    nullable = NULLABLE_COLUMNS.get(table, set())
    return [f.name for f in STAR_SCHEMAS[table].fields if f.name not in nullable]


# Extract columns that must never be null before a load starts.
REQUIRED_COLUMNS = ["order_id", "order_date", "customer_id", "product_id", "region", "sales", "quantity"]

# Extract columns that the star stores from every line and declares NOT NULL.
LOADED_COLUMNS = [*REQUIRED_COLUMNS, "profit", "customer_name", "segment", "country", "state", "city"]

# Fact columns the integrity test suite requires to be filled.
FACT_REQUIRED_COLUMNS = [
    "order_id",
    "date_id",
    "customer_id",
    "product_id",
    "region_id",
    "sales_amount",
    "quantity",
]

# Declared VARCHAR widths of the warehouse, keyed by extract column.
TEXT_WIDTHS = {
    "order_id": 20,
    "customer_id": 20,
    "customer_name": 100,
    "segment": 50,
    "product_id": 20,
    "product_name": 200,
    "category": 50,
    "sub_category": 50,
    "region": 50,
    "state": 50,
    "city": 100,
    "postal_code": 10,
    "country": 50,
    "ship_mode": 30,
}

# Text columns whose longest value sizes the warehouse columns.
PROFILED_TEXT_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "customer_name",
    "product_name",
    "ship_mode",
    "segment",
    "category",
    "sub_category",
    "region",
    "state",
    "city",
    "country",
]

# Categorical columns of the extract profiled by value frequency.
CATEGORICAL_COLUMNS = ["ship_mode", "segment", "country", "region", "category", "sub_category"]

POSTAL_CODE_WIDTH = 5
