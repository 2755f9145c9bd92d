"""Readers for the message log and the star tables stored as parquet.

A table named ``name`` lives at ``{folder}/{name}.parquet`` (a file or a
folder of part files).  Only the declared columns are selected, so parquet
scans read just what a query needs and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar import schemas as S

MESSAGES = "order_messages"
FACTS = "fact_orders"
CUSTOMERS = "dim_customer"
PRODUCTS = "dim_product"
DATES = "dim_date"
HOLIDAYS = "holidays"

_COLUMNS = {
    MESSAGES: [f.name for f in S.MESSAGE_LOG.fields],
    FACTS: S.FACT_COLUMNS,
    CUSTOMERS: S.DIM_CUSTOMER_COLUMNS,
    PRODUCTS: S.DIM_PRODUCT_COLUMNS,
    DATES: S.DIM_DATE_COLUMNS,
    HOLIDAYS: [f.name for f in S.HOLIDAYS.fields],
}

_SCHEMAS = {
    MESSAGES: S.MESSAGE_LOG,
    FACTS: S.FACT_ORDERS,
    CUSTOMERS: S.DIM_CUSTOMER,
    PRODUCTS: S.DIM_PRODUCT,
    DATES: S.DIM_DATE,
    HOLIDAYS: S.HOLIDAYS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` with their declared types."""
    schema = _SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared columns and types."""
    return conform(spark.read.parquet(table_path(folder, name)), name)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FACTS)


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CUSTOMERS)


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCTS)


def read_dates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DATES)


def read_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HOLIDAYS)
