"""Jobs over dimension history: (spark, tables_dir) -> DataFrame.

Histories are rebuilt from the message log ``{tables_dir}/order_messages.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.measures import sales_measures
from orderstar.operators import history, messages
from orderstar.plans import reports
from orderstar.session import new_run_dir, stage
from orderstar.sources import tables
from orderstar.sources.history_store import HistoryStore

DEFAULT_AS_OF = dt.datetime(2026, 4, 1)


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded log, written once so every branch of a history plan scans it."""
    return stage(messages.decode_orders(tables.read_messages(spark, tables_dir)), "decoded")


def scd2_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_history(_decoded(spark, tables_dir))


def scd2_product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.product_history(_decoded(spark, tables_dir))


def scd3_product_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.product_price_scd3(_decoded(spark, tables_dir))


def hybrid_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.hybrid_customer_dimension(_decoded(spark, tables_dir))


def hybrid_product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.hybrid_product_dimension(_decoded(spark, tables_dir))


def customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_changes(_decoded(spark, tables_dir))


def product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.product_changes(_decoded(spark, tables_dir))


def orders_as_of_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.orders_as_of_history(_decoded(spark, tables_dir))


def order_lines_product_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.order_lines_product_as_of(_decoded(spark, tables_dir))


def customers_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return history.customers_as_of(history.customer_history(_decoded(spark, tables_dir)), as_of)


def multi_region_at_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who ordered from more than one region, by the region valid at each order."""
    lines = history.orders_as_of_history(_decoded(spark, tables_dir))
    out = (
        lines.groupBy("customer_id")
        .agg(
            F.count_distinct("customer_region").alias("region_count"),
            F.count_distinct("order_id").alias("orders"),
        )
        .where(F.col("region_count") > 1)
    )
    return out.orderBy(F.col("region_count").desc(), "customer_id")


def monthly_sales_at_order_time(
    spark: SparkSession, tables_dir: str, year: int = 2026, month: int = 4
) -> DataFrame:
    """Monthly sales by the category and region valid when each line was ordered.

    Only customers and products ordered in the month need their history, so
    the events are first restricted to those keys (semi joins) before the
    ordered scans run.
    """
    decoded = _decoded(spark, tables_dir)
    first = dt.date(year, month, 1)
    month_lines = messages.loadable(decoded).where(F.trunc("date_id", "month") == F.lit(first))
    scoped = decoded.join(
        month_lines.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    customers_then = history.orders_as_of_history(scoped).select("seq", "customer_region")
    scoped_products = decoded.join(month_lines.select("product_id").distinct(), "product_id", "left_semi")
    products_then = history.order_lines_product_as_of(scoped_products).select("seq", "category")
    lines = (
        month_lines.select("seq", "order_id", "date_id", "quantity", "total_amount")
        .join(customers_then, "seq")
        .join(products_then, "seq")
    )
    report = lines.groupBy(
        F.year("date_id").alias("year"), F.month("date_id").alias("month"), "category", "customer_region"
    ).agg(*sales_measures())
    return report.orderBy(*[F.col(c).asc_nulls_last() for c in reports.REPORT_KEYS])


def lower_median(df: DataFrame, col: str) -> int:
    """The lower median of a non-null numeric column, computed exactly.

    Counts rows in a thousand ranges of equal width and goes on in the range that
    holds the median, until it is one value.  Each round sends one count per
    range to the driver, whatever the number of rows.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias("_x"))
    low, high, n = values.agg(F.min("_x"), F.max("_x"), F.count("_x")).first()
    if n == 0:
        raise ValueError("lower median of an empty column")
    rank = (n - 1) // 2  # 0-based position of the lower median, from ``low``
    while low < high:
        width = -(-(high - low + 1) // 1000)
        inside = values.where(F.col("_x").between(low, high))
        counts = inside.groupBy(F.floor((F.col("_x") - low) / width).alias("part")).count().orderBy("part").collect()
        for part, count in counts:
            if rank < count:
                low, high = low + part * width, min(high, low + (part + 1) * width - 1)
                break
            rank -= count
    return int(low)


def scd2_incremental_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build customer history up to the lower median seq, then apply the rest as one batch.

    The stored history after the batch equals the history built from the
    whole log; customers absent from the batch keep their stored rows.
    """
    log = tables.read_messages(spark, tables_dir)
    split = lower_median(log, "seq")
    store = HistoryStore(spark, new_run_dir(spark, "scd2_incremental_apply"))
    store.apply(messages.decode_orders(log.where(F.col("seq") <= split)), 1)
    store.apply(messages.decode_orders(log.where(F.col("seq") > split)), 2)
    return store.history()


def facts_at_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored fact row with the customer and product attributes valid when it was ordered.

    Histories come from the message log; facts ordered before a customer's
    or product's first logged event get nulls for that side.
    """
    decoded = _decoded(spark, tables_dir)
    customers = stage(history.customer_history(decoded), "customer_history")
    products = stage(history.product_history(decoded), "product_history")
    return history.facts_at_order_time(tables.read_facts(spark, tables_dir), customers, products)
