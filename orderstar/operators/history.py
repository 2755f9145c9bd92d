"""Dimension history from the message log: SCD types 2, 3 and hybrid.

Events are the messages whose attributes load (see the stage rules in
``messages``) and that carry an order timestamp.  History follows event
time, then arrival: per key, events are ordered by ``order_timestamp`` then
``seq``, and a new version opens at every event whose tracked values differ
from the previous event's (null equal to null, text compared exactly).
Versions are half-open intervals ``[effective_date, end_date)``; two changes
at one instant leave a zero-length version, which no point in time matches.

The scans run through ``ordered_scan.mark_changes`` so that a key holding a
large share of all events never lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.clock import wall_clock
from orderstar.operators import dimensions, messages
from orderstar.operators.ordered_scan import BUCKET, mark_changes

CUSTOMER_TRACKED = ["customer_name", "customer_region"]
PRODUCT_TRACKED = ["product_name", "category", "price"]
HISTORY_COLUMNS = ["version", "effective_date", "end_date"]


def customer_events(decoded: DataFrame) -> DataFrame:
    """Customer attribute events: messages passing the customer stage with a timestamp."""
    return messages.passes_customer_stage(decoded).where(F.col("order_timestamp").isNotNull()).select(
        "seq", "order_id", "order_timestamp", "customer_id", "customer_name", "customer_region",
        F.col("failed_stage").isNull().alias("is_line"),
    )


def product_events(decoded: DataFrame) -> DataFrame:
    """Product attribute events: messages passing the product stage with a timestamp, price in cents."""
    return messages.passes_product_stage(decoded).where(F.col("order_timestamp").isNotNull()).select(
        "seq", "order_id", "order_timestamp", "product_id", "product_name", "category",
        F.col("price").cast("decimal(10,2)").alias("price"),
        F.col("failed_stage").isNull().alias("is_line"),
    )


def versions_from_changes(marked: DataFrame, key: str, tracked: list[str], time_col: str = "order_timestamp") -> DataFrame:
    """One row per version from events flagged by ``mark_changes``.

    A version opens at a change event and ends when the key's next change
    happens, which the scan already carries as ``next_change_at``; no
    second pass over the events is needed.
    """
    return marked.where(F.col("is_change")).select(
        key,
        *tracked,
        "version",
        F.col(time_col).alias("effective_date"),
        F.col("next_change_at").alias("end_date"),
    )


def scd2_history(
    events: DataFrame, key: str, tracked: list[str], time_col: str = "order_timestamp"
) -> DataFrame:
    """Type 2 history: one row per version of ``tracked`` with its validity interval.

    Only the columns the scan needs are kept, so both branches of the scan
    read the same shuffled rows and Spark reuses that exchange.
    """
    needed = events.select(key, time_col, "seq", *tracked)
    marked = mark_changes(needed, key, tracked, time_col=time_col)
    return versions_from_changes(marked, key, tracked, time_col)


def customer_history(decoded: DataFrame) -> DataFrame:
    """Type 2 history of customer name and region."""
    return scd2_history(customer_events(decoded), "customer_id", CUSTOMER_TRACKED)


def product_history(decoded: DataFrame) -> DataFrame:
    """Type 2 history of product name, category and price."""
    return scd2_history(product_events(decoded), "product_id", PRODUCT_TRACKED)


def scd3(events: DataFrame, key: str, column: str, time_col: str = "order_timestamp") -> DataFrame:
    """Type 3: current value, the previous different value and when it was replaced.

    Built from the type 2 versions of ``column`` alone, so changes of other
    attributes are ignored; a null value counts as a value.
    """
    marked = mark_changes(events, key, [column], time_col=time_col)
    # A change event's _prev holds the values just before it: the previous
    # version's value.  The last change per key therefore carries all three
    # answers, found by one max_by aggregation (combined per task).
    last_change = F.max_by(
        F.struct(
            F.col(column).alias("current"),
            F.col("_prev").getField(column).alias("previous"),
            F.col("version"),
            F.col(time_col).alias("changed_at"),
        ),
        F.col("version"),
    )
    latest = marked.where(F.col("is_change")).groupBy(key).agg(last_change.alias("_c"))
    return latest.select(
        key,
        F.col("_c.current").alias(f"current_{column}"),
        F.when(F.col("_c.version") > 1, F.col("_c.previous")).alias(f"previous_{column}"),
        F.when(F.col("_c.version") > 1, F.col("_c.changed_at")).alias(f"{column}_changed_at"),
    )


def product_price_scd3(decoded: DataFrame) -> DataFrame:
    """Type 3 price per product: current, previous and when it changed."""
    return scd3(product_events(decoded), "product_id", "price")


def hybrid_customer_dimension(decoded: DataFrame) -> DataFrame:
    """Name overwritten by the last arrival (type 1), region kept as type 2 history."""
    names = dimensions.latest_by_arrival(
        dimensions.customer_changes_source(decoded), "customer_id", ["customer_name"]
    ).select("customer_id", "customer_name")
    regions = scd2_history(customer_events(decoded), "customer_id", ["customer_region"])
    return regions.join(names, "customer_id").select(
        "customer_id", "customer_name", "customer_region", *HISTORY_COLUMNS
    )


def hybrid_product_dimension(decoded: DataFrame) -> DataFrame:
    """Name and category overwritten (type 1), price as current plus previous (type 3)."""
    latest = dimensions.latest_by_arrival(
        dimensions.product_changes_source(decoded), "product_id", ["product_name", "category"]
    ).select("product_id", "product_name", "category")
    prices = product_price_scd3(decoded)
    return prices.join(latest, "product_id").select(
        "product_id", "product_name", "category", "current_price", "previous_price", "price_changed_at"
    )


def attribute_changes(events: DataFrame, key: str, tracked: list[str], time_col: str = "order_timestamp") -> DataFrame:
    """One row per event and attribute whose value differs from the key's previous event.

    A key's first event is no change; an event changing two attributes
    gives two rows.  One ordered scan serves every attribute, since each
    event is compared with its predecessor as a whole.
    """
    marked = mark_changes(events, key, tracked, time_col=time_col)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("attribute"),
                F.col("_prev").getField(c).cast("string").alias("old_value"),
                F.col(c).cast("string").alias("new_value"),
                F.col("_prev").getField(c).eqNullSafe(F.col(c)).alias("_same"),
            )
            for c in tracked
        ]
    )
    exploded = marked.where(F.col("_prev").isNotNull() & F.col("is_change")).select(
        key, "seq", F.col(time_col).alias("changed_at"), F.explode(rows).alias("_c")
    )
    return exploded.where(~F.col("_c._same")).select(
        key, "_c.attribute", "seq", "_c.old_value", "_c.new_value", "changed_at"
    )


def customer_changes(decoded: DataFrame) -> DataFrame:
    """Every change to a customer's name or region: attribute, old and new value, when."""
    return attribute_changes(customer_events(decoded), "customer_id", CUSTOMER_TRACKED)


def product_changes(decoded: DataFrame) -> DataFrame:
    """Every change to a product's name, category or price: attribute, old and new value, when."""
    return attribute_changes(product_events(decoded), "product_id", PRODUCT_TRACKED)


def as_of_events(
    events: DataFrame, key: str, tracked: list[str], time_col: str = "order_timestamp"
) -> DataFrame:
    """For each event flagged ``is_line``, the version valid at its own time.

    A line's own event is part of the history, so the version valid at its
    time is the last version opened at or before that instant.  Versions
    only change at events and values are constant within a version, so that
    is the version and values of the key's last event (greatest seq) at the
    same instant; several events at one instant leave zero-length versions,
    and the one opened last applies.  The window groups (key, day, instant)
    and reuses the scan's (key, day) partitioning: no range join, no shuffle.
    """
    marked = mark_changes(events, key, tracked, time_col=time_col)
    same_instant = Window.partitionBy(key, BUCKET, time_col)
    last_at_instant = F.max_by(F.struct(F.col("version"), *[F.col(c) for c in tracked]), F.col("seq"))
    at_time = marked.withColumn("_valid", last_at_instant.over(same_instant))
    return at_time.where(F.col("is_line")).select(
        "seq", "order_id", key, time_col, F.col("_valid.version").alias("version"),
        *[F.col(f"_valid.{c}").alias(c) for c in tracked],
    )


def orders_as_of_history(decoded: DataFrame) -> DataFrame:
    """Each loaded order line with the customer version valid when it was ordered."""
    valid = as_of_events(customer_events(decoded), "customer_id", CUSTOMER_TRACKED)
    return valid.select(
        "seq", "order_id", "order_timestamp", "customer_id", "version", "customer_name", "customer_region"
    )


def order_lines_product_as_of(decoded: DataFrame) -> DataFrame:
    """Each loaded order line with the product version valid when it was ordered."""
    valid = as_of_events(product_events(decoded), "product_id", PRODUCT_TRACKED)
    return valid.select(
        "seq", "order_id", "order_timestamp", "product_id", "version", "product_name", "category", "price"
    )


def dimension_as_of(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The versions valid at ``as_of``: effective at or before it, ending after it.

    A filter on the history, so it reaches the parquet scan of a stored
    history; zero-length versions never qualify.
    """
    t = wall_clock(as_of)
    return history.where(
        (F.col("effective_date") <= t) & (F.col("end_date").isNull() | (F.col("end_date") > t))
    )


def customers_as_of(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The customer dimension as it stood at ``as_of``, from the type 2 history."""
    return dimension_as_of(history, as_of).select("customer_id", "customer_name", "customer_region", "version")


def facts_at_order_time(facts: DataFrame, customer_versions: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Stored fact rows with the customer and product versions valid when each was ordered.

    Two as-of joins on the type 2 histories; a fact ordered before a key's
    first version, or with a null key, gets nulls.  Fact rows are kept one
    for one, repeats included.
    """
    from orderstar.operators.ordered_scan import join_as_of

    with_customer = join_as_of(
        facts,
        customer_versions.withColumnRenamed("version", "customer_version"),
        "customer_id",
        "order_timestamp",
        "effective_date",
        "customer_version",
        ["customer_version", "customer_name", "customer_region"],
    )
    return join_as_of(
        with_customer,
        product_versions.withColumnRenamed("version", "product_version"),
        "product_id",
        "order_timestamp",
        "effective_date",
        "product_version",
        ["product_version", "product_name", "category", "price"],
    )
