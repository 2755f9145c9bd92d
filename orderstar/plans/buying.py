"""How customers buy: retention by cohort, products ordered together, sales per price, demand to come.

All ids compare exactly, and fact rows count whether or not a dimension knows them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.clock import wall_clock
from orderstar.operators import messages
from orderstar.operators.ordered_scan import mark_changes

#: Products of one order that a task pairs with all others of the order at a time.
PAIRED_PRODUCTS = 1_000

#: What a period's sales weigh in a forecast against those of the period after it.
PERIOD_WEIGHT = 0.7


def customer_cohort_retention(facts: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order and followed through every later month.

    One row per cohort and month in which some of it ordered.  Rows without
    customer or time are left out.  Lines first shrink to one row per customer,
    month and order, so the largest customer's lines are spread over its orders
    before anything is joined by customer.
    """
    placed = (
        facts.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .groupBy("customer_id", F.trunc("order_timestamp", "month").alias("month"), "order_id")
        .agg(F.sum("total_amount").alias("amount"))
    )
    cohorts = placed.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (
        placed.join(cohorts, "customer_id")
        .groupBy("cohort_month", months.alias("months_since"))
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("amount").cast("decimal(20,2)").alias("total_sales"),
        )
    )
    # Everyone orders in the month that defines the cohort.
    sizes = active.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        "total_orders",
        "total_sales",
    )


def _with_smaller(products: DataFrame, group: list[str], own: Column) -> DataFrame:
    """Each product of a ``group`` paired with every smaller one of it for which ``own`` is not null."""
    smaller = Window.partitionBy(*group).orderBy("product_id").rowsBetween(Window.unboundedPreceding, -1)
    met = products.select(F.collect_list(own).over(smaller).alias("smaller"), F.col("product_id").alias("product_b"))
    return met.select(F.explode("smaller").alias("product_a"), "product_b")


def products_bought_together(facts: DataFrame, paired: int = PAIRED_PRODUCTS) -> DataFrame:
    """Every pair of products that share an order, with how often they do and how much more than by chance.

    Lift is the number of common orders over the number expected if products were
    ordered independently.  Products are brought together by order once, and paired
    there.  Only an order of more than ``paired`` products is dealt out again: its
    products belong to slices of about ``paired``, and each slice meets all products
    of the order in a task of its own, so even a huge order is paired by many tasks.
    """
    held = facts.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    order = Window.partitionBy("order_id").orderBy("product_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sized = held.select(
        "order_id",
        "product_id",
        F.ceil(F.count(F.lit(1)).over(order) / paired).cast("int").alias("slices"),
        F.first("product_id").over(order).alias("first_product"),
    )
    usual = _with_smaller(sized.where("slices = 1"), ["order_id"], F.col("product_id"))
    dealt = sized.where("slices > 1").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    own = F.when(F.pmod(F.xxhash64("product_id"), "slices") == F.col("slice"), F.col("product_id"))
    # Slices are small and their pairs many, so their number of partitions is fixed: Spark would merge them by size.
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = _with_smaller(dealt.repartition(tasks, "order_id", "slice"), ["order_id", "slice"], own)
    pairs = usual.unionByName(large).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    sold = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = sized.where("product_id = first_product").agg(F.count(F.lit(1)).alias("all_orders"))  # a single row
    lift = F.col("orders_together") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .join(F.broadcast(total))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


def sales_by_price_period(decoded: DataFrame) -> DataFrame:
    """What each product sold under each of its successive prices, and how many units a day.

    Loadable lines follow each other by order time, then arrival; a period is a
    longest run of lines at one price, so a price that returns opens a new one.
    The last period of a product is still open: it has no end and no daily rate.
    """
    lines = messages.loadable(decoded).select(
        "product_id", "order_timestamp", "seq", F.col("price").cast("decimal(10,2)").alias("price"), "quantity", "total_amount"
    )
    marked = mark_changes(lines, "product_id", ["price"])
    periods = marked.groupBy("product_id", F.col("version").alias("period")).agg(
        F.first("price").alias("price"),  # the same on all lines
        F.min("order_timestamp").alias("start_at"),
        F.max(F.when(F.col("is_change"), F.col("next_change_at"))).alias("end_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").cast("decimal(20,2)").alias("sales"),
    )
    days = F.timestamp_diff("MICROSECOND", F.col("start_at"), F.col("end_at")) / 86_400_000_000
    return periods.withColumn("units_per_day", F.try_divide(F.col("units").cast("double"), days))


def demand_forecast(facts: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Units each product is expected to sell in the ``days`` from ``as_of``, and those it sold in the days before.

    The forecast is the weighted mean of what the product sold in successive periods
    of ``days`` back to its first sale, each weighing PERIOD_WEIGHT of the next one.
    It follows changes within months without taking one lucky month for a trend.
    Only orders before ``as_of`` count; returns subtract, but no forecast is negative.
    """
    midnight = dt.datetime.combine(as_of.date(), dt.time())
    since_midnight = F.make_dt_interval(secs=F.lit((as_of - midnight).total_seconds()))
    age = F.date_diff(F.lit(as_of.date()), F.to_date(F.col("order_timestamp") - since_midnight))  # in days begun
    known = facts.where(F.col("product_id").isNotNull() & (F.col("order_timestamp") < wall_clock(as_of)))
    periods = known.groupBy("product_id", F.floor((age - 1) / days).alias("period")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    weight = F.pow(F.lit(PERIOD_WEIGHT), F.col("period"))
    weights = (1 - F.pow(F.lit(PERIOD_WEIGHT), F.max("period") + 1)) / (1 - PERIOD_WEIGHT)
    return periods.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("period") == 0, F.col("units"))), F.lit(0)).alias("recent_units"),
        F.greatest(F.sum(F.col("units") * weight) / weights, F.lit(0.0)).alias("forecast_units"),
    )
