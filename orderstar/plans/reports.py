"""Sales reports over the star schema.

Every report is a function of DataFrames returning a lazy DataFrame, so the
caller decides whether to write it, show it or collect it.  Joins follow one
policy:

* the calendar is broadcast, since its size is bounded by the days it covers;
* product and customer dimensions are joined plainly: adaptive execution
  turns the join into a broadcast when the dimension is small at run time,
  and otherwise splits skewed partitions (one reseller account holds about a
  tenth of all lines) of a sort-merge join;
* only the columns a report needs are selected before a join, so parquet
  scans read just those columns and push the filters down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.clock import wall_clock
from orderstar.functions.measures import sales_measures, unit_price

REPORT_KEYS = ["year", "month", "category", "customer_region"]

GRAINS = ("year", "quarter", "month", "day")


def _sorted_nulls_last(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def restrict_to_calendar_span(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Keep facts dated within the span of ``days`` before any join.

    The span's two bounds come from the (small, bounded) calendar rows; the
    resulting range filter reaches the parquet scan, where row groups and,
    for the stored layout, order-month partitions outside the span are
    skipped.  The calendar join that follows still decides exactly which
    facts count, so the filter never changes a result.
    """
    lo, hi = days.agg(F.min("date_id"), F.max("date_id")).first()
    if lo is None:
        return facts.where(F.lit(False))
    cond = F.col("date_id").between(F.lit(lo), F.lit(hi))
    if "order_month" in facts.columns:
        cond = cond & F.col("order_month").between(lo.strftime("%Y-%m"), hi.strftime("%Y-%m"))
    return facts.where(cond)


def _sales_lines(
    facts: DataFrame, dates: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Fact lines with year, month, category and region (inner joins)."""
    lines = facts.select("order_id", "customer_id", "product_id", "date_id", "quantity", "total_amount")
    return (
        lines.join(F.broadcast(dates.select("date_id", "year", "month")), "date_id")
        .join(products.select("product_id", "category"), "product_id")
        .join(customers.select("customer_id", "customer_region"), "customer_id")
    )


def monthly_sales(
    facts: DataFrame,
    dates: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    year: int,
    month: int,
) -> DataFrame:
    """One month's sales by product category and customer region.

    A fact counts once per matching row of each dimension; facts with null or
    unmatched keys drop out.  ``total_orders`` counts distinct orders, the
    mean is per line.  Category and region are the dimensions' current values.
    """
    month_days = dates.where((F.col("year") == year) & (F.col("month") == month))
    month_facts = restrict_to_calendar_span(facts, month_days)
    report = _sales_lines(month_facts, month_days, products, customers).groupBy(*REPORT_KEYS).agg(*sales_measures())
    return _sorted_nulls_last(report, REPORT_KEYS)


def resolve_report_month(year: int | None, month: int | None, as_of: dt.date) -> tuple[int, int]:
    """The requested month, or the month containing ``as_of`` unless both are given and non-zero."""
    if year and month:
        return int(year), int(month)
    return as_of.year, as_of.month


def monthly_sales_current(
    facts: DataFrame,
    dates: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    as_of: dt.date,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """``monthly_sales`` for the given month, falling back to the month of ``as_of``."""
    y, m = resolve_report_month(year, month, as_of)
    return monthly_sales(facts, dates, products, customers, y, m)


def monthly_sales_all_months(
    facts: DataFrame, dates: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """The monthly report for every calendar month at once (a backfill)."""
    report = _sales_lines(facts, dates, products, customers).groupBy(*REPORT_KEYS).agg(*sales_measures())
    return _sorted_nulls_last(report, REPORT_KEYS)


def monthly_sales_approx(
    facts: DataFrame,
    dates: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    year: int,
    month: int,
) -> DataFrame:
    """``monthly_sales`` with a HyperLogLog++ estimate of distinct orders.

    The estimate (1% relative standard deviation) avoids the extra shuffle an
    exact distinct count needs; sums and means stay exact.
    """
    month_days = dates.where((F.col("year") == year) & (F.col("month") == month))
    report = (
        _sales_lines(restrict_to_calendar_span(facts, month_days), month_days, products, customers)
        .groupBy(*REPORT_KEYS)
        .agg(*sales_measures(approximate_orders=True))
    )
    return _sorted_nulls_last(report, REPORT_KEYS)


def top_repeat_customers(
    facts: DataFrame,
    customers: DataFrame,
    as_of: dt.datetime,
    days: int = 30,
    k: int = 5,
) -> DataFrame:
    """The ``k`` customers with the most distinct orders since ``as_of - days``.

    No upper time bound and no second order required.  Ties are broken by
    spend (nulls last), then id, name and region ascending.  The final
    ordering is a top-k (``TakeOrderedAndProject``), not a global sort.
    """
    since = wall_clock(as_of) - F.make_dt_interval(days=F.lit(days))
    recent = facts.where(F.col("order_timestamp") >= since).select("order_id", "customer_id", "total_amount")
    grouped = (
        recent.join(customers.select("customer_id", "customer_name", "customer_region"), "customer_id")
        .groupBy("customer_id", "customer_name", "customer_region")
        .agg(*sales_measures(orders="order_count", spent="total_spent", quantity=None))
    )
    return grouped.orderBy(
        F.col("order_count").desc(),
        F.col("total_spent").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("customer_name").asc_nulls_last(),
        F.col("customer_region").asc_nulls_last(),
    ).limit(k)


def product_sales_stats(facts: DataFrame, products: DataFrame) -> DataFrame:
    """All-time units sold and unweighted mean unit price per product sold.

    Facts are first reduced per product id (partial aggregation before the
    shuffle); the reduced rows then meet the product dimension, where a
    repeated id multiplies them as the line-level join would.
    """
    per_product = (
        facts.where(F.col("product_id").isNotNull())
        .withColumn("_unit", unit_price(F.col("total_amount"), F.col("quantity")))
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("_qty"),
            F.sum("_unit").alias("_unit_sum"),
            F.count("_unit").alias("_unit_n"),
        )
    )
    joined = per_product.join(products.select("product_id", "product_name", "category"), "product_id")
    report = joined.groupBy("product_id", "product_name", "category").agg(
        F.sum("_qty").cast("bigint").alias("total_quantity_sold"),
        F.try_divide(F.sum("_unit_sum").cast("double"), F.sum("_unit_n")).alias("average_price"),
    )
    return report.orderBy(
        F.col("total_quantity_sold").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
    )


def multi_region_customers(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose matched dimension rows carry more than one region.

    Counted over the current customer dimension, this finds only ids stored
    more than once with different regions; an empty result is normal.  Only
    the existence of a fact matters, so fact ids are reduced to distinct
    values (combined on each task) before meeting the dimension.
    """
    ordering = facts.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    matched = customers.select("customer_id", "customer_name", "customer_region").join(
        ordering, "customer_id", "left_semi"
    )
    report = (
        matched.groupBy("customer_id", "customer_name")
        .agg(F.count_distinct("customer_region").alias("region_count"))
        .where(F.col("region_count") > 1)
    )
    return report.orderBy(
        F.col("region_count").desc(), F.col("customer_id").asc_nulls_last(), F.col("customer_name").asc_nulls_last()
    )


def star_join_orders(
    facts: DataFrame, dates: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Denormalised order lines: each fact with calendar, product and customer attributes."""
    lines = facts.select(
        "order_id", "order_timestamp", "customer_id", "product_id", "date_id", "quantity", "total_amount"
    )
    joined = (
        lines.join(F.broadcast(dates.select("date_id", "year", "month", "quarter", "is_weekend")), "date_id")
        .join(products.select("product_id", "product_name", "category"), "product_id")
        .join(customers.select("customer_id", "customer_name", "customer_region"), "customer_id")
    )
    return joined.select(
        "order_id",
        "order_timestamp",
        "customer_id",
        "product_id",
        "date_id",
        "quantity",
        "total_amount",
        "year",
        "month",
        "quarter",
        "is_weekend",
        "product_name",
        "category",
        "customer_name",
        "customer_region",
    )


def _period_start(grain: str, date_id: Column) -> Column:
    if grain == "day":
        return date_id
    if grain in ("year", "quarter", "month"):
        return F.trunc(date_id, grain)
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def _calendar_lines(facts: DataFrame, dates: DataFrame) -> DataFrame:
    lines = facts.select("order_id", "date_id", "quantity", "total_amount")
    return lines.join(F.broadcast(dates.select("date_id")), "date_id")


def sales_by_period(facts: DataFrame, dates: DataFrame, grain: str = "month") -> DataFrame:
    """Sales totals per calendar period at one grain: year, quarter, month or day."""
    start = _period_start(grain, F.col("date_id"))
    report = (
        _calendar_lines(facts, dates)
        .groupBy(start.alias("period_start"))
        .agg(*sales_measures())
        .select(F.lit(grain).alias("grain"), "period_start", "total_orders", "total_quantity", "total_sales",
                "average_order_value")
    )
    return report.orderBy("period_start")


def sales_rollup_periods(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales totals at every calendar grain and overall, in one pass.

    The grains nest (year > quarter > month > day), so an order counts once in
    each period on the first of its days there.  These first days add up like
    any other measure: the ``rollup`` runs over one row per day, however many
    orders there are, and is exact.
    """
    per_day_order = (
        _calendar_lines(facts, dates)
        .groupBy("date_id", "order_id")
        .agg(
            F.sum("quantity").alias("_qty"),
            F.sum("total_amount").alias("_amt"),
            F.count("total_amount").alias("_n"),
        )
    )
    # An order has at most one row per day of the calendar here.
    before = F.lag("date_id").over(Window.partitionBy("order_id").orderBy("date_id"))
    earlier = per_day_order.withColumn("_before", before)
    new = {"all": F.col("_before").isNull()}
    for grain in GRAINS:
        new[grain] = new["all"] | (_period_start(grain, F.col("_before")) != _period_start(grain, F.col("date_id")))
    per_day = earlier.groupBy("date_id").agg(
        F.sum("_qty").alias("_qty"),
        F.sum("_amt").alias("_amt"),
        F.sum("_n").alias("_n"),
        *[F.count_if(F.col("order_id").isNotNull() & first).alias(f"_{grain}_orders") for grain, first in new.items()],
    )
    days = per_day.select(
        "*",
        F.trunc("date_id", "year").alias("_y"),
        F.trunc("date_id", "quarter").alias("_q"),
        F.trunc("date_id", "month").alias("_m"),
        F.col("date_id").alias("_d"),
    )
    rolled = days.rollup("_y", "_q", "_m", "_d").agg(
        *[F.sum(f"_{grain}_orders").alias(f"_{grain}_orders") for grain in new],
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.sum("_amt").cast("decimal(20,2)").alias("total_sales"),
        F.try_divide(F.sum("_amt").cast("double"), F.sum("_n")).alias("average_order_value"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id sets one bit per rolled-up column: _d is bit 0 ... _y bit 3.
    grain = (
        F.when(F.col("_gid") == 0, F.lit("day"))
        .when(F.col("_gid") == 1, F.lit("month"))
        .when(F.col("_gid") == 3, F.lit("quarter"))
        .when(F.col("_gid") == 7, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    start = (
        F.when(F.col("_gid") == 0, F.col("_d"))
        .when(F.col("_gid") == 1, F.col("_m"))
        .when(F.col("_gid") == 3, F.col("_q"))
        .when(F.col("_gid") == 7, F.col("_y"))
    )
    orders = (
        F.when(F.col("_gid") == 0, F.col("_day_orders"))
        .when(F.col("_gid") == 1, F.col("_month_orders"))
        .when(F.col("_gid") == 3, F.col("_quarter_orders"))
        .when(F.col("_gid") == 7, F.col("_year_orders"))
        .otherwise(F.col("_all_orders"))
    )
    report = rolled.select(
        grain.alias("grain"),
        start.alias("period_start"),
        orders.alias("total_orders"),
        "total_quantity",
        "total_sales",
        "average_order_value",
    )
    return report.orderBy("grain", F.col("period_start").asc_nulls_first())


def sales_by_day_type(facts: DataFrame, holiday_calendar: DataFrame) -> DataFrame:
    """Sales split by weekend and holiday flags, with the number of trading days.

    Lines are reduced to one row per (day, order) before the calendar join,
    so the two distinct counts expand as few rows as possible.
    """
    per_day_order = (
        facts.where(F.col("date_id").isNotNull())
        .groupBy("date_id", "order_id")
        .agg(
            F.sum("quantity").alias("_qty"),
            F.sum("total_amount").alias("_amt"),
            F.count("total_amount").alias("_n"),
        )
    )
    lines = per_day_order.join(
        F.broadcast(holiday_calendar.select("date_id", "is_weekend", "is_holiday")), "date_id"
    )
    report = lines.groupBy("is_weekend", "is_holiday").agg(
        F.count_distinct("date_id").alias("days"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.sum("_amt").cast("decimal(20,2)").alias("total_sales"),
        F.try_divide(F.sum("_amt").cast("double"), F.sum("_n")).alias("average_order_value"),
    )
    return report.orderBy("is_weekend", "is_holiday")
