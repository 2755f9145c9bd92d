"""Type 1 dimension maintenance: the last arrival wins.

A message's customer and product attributes overwrite the stored row for
its id, whatever the message's event time: the message with the greatest
``seq`` (arrival position) wins, nulls included.  Matched rows keep
``created_at`` and get ``updated_at = load_ts`` even when nothing changed;
new ids are inserted with both stamps set to ``load_ts``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.clock import wall_clock
from orderstar.operators import messages

CUSTOMER_KEY = "customer_id"
CUSTOMER_VALUES = ["customer_name", "customer_region"]
PRODUCT_KEY = "product_id"
PRODUCT_VALUES = ["product_name", "category", "price"]


def latest_by_arrival(rows: DataFrame, key: str, value_cols: list[str], order_col: str = "seq") -> DataFrame:
    """Per ``key``, ``value_cols`` of the row with the greatest ``order_col``.

    ``max_by`` is combined on every task before the shuffle, so a key
    carrying a large share of all rows (a reseller account) costs one row
    per task rather than one task holding all its rows.  The winning
    ``order_col`` is kept so a later merge can compare arrivals.
    """
    winner = F.max_by(F.struct(*[F.col(c) for c in value_cols], F.col(order_col).alias("_arrival")), F.col(order_col))
    return rows.groupBy(key).agg(winner.alias("_w")).select(key, *[F.col(f"_w.{c}").alias(c) for c in value_cols],
                                                             F.col("_w._arrival").alias(order_col))


def customer_changes_source(decoded: DataFrame) -> DataFrame:
    """Customer attributes carried by messages that pass the customer stage."""
    return messages.passes_customer_stage(decoded).select("seq", CUSTOMER_KEY, *CUSTOMER_VALUES)


def product_changes_source(decoded: DataFrame) -> DataFrame:
    """Product attributes of messages that pass the product stage, price in cents."""
    return messages.passes_product_stage(decoded).select(
        "seq",
        PRODUCT_KEY,
        "product_name",
        "category",
        F.col("price").cast("decimal(10,2)").alias("price"),
    )


def type1_merge(
    existing: DataFrame,
    latest: DataFrame,
    key: str,
    value_cols: list[str],
    load_ts: dt.datetime,
) -> DataFrame:
    """Merge ``latest`` (one row per key, with its arrival ``seq``) into ``existing``.

    Rows of ``existing`` whose key is absent from ``latest`` pass unchanged;
    every stored copy of a matched key takes the new values, keeps
    ``created_at`` and gets ``updated_at = load_ts``; keys only in
    ``latest`` are inserted.  Sides are told apart by presence markers, not
    by ``coalesce``, so an overwrite with null is kept.

    When ``existing`` carries ``last_seq`` (the arrival that set a stored
    row), a source row wins only if it arrived later, so applying batches in
    any order gives the same dimension.  Rows without ``last_seq`` (loaded
    from elsewhere) always lose to a message.  The result carries
    ``last_seq`` for the next merge.

    Both sides are shuffled once on the key and the whole dimension is written
    anew, so one full outer join serves every size of batch.
    """
    ts = wall_clock(load_ts)
    if "last_seq" not in existing.columns:
        existing = existing.withColumn("last_seq", F.lit(None).cast(latest.schema["seq"].dataType))
    source = latest.select(
        F.col(key),
        *[F.col(c).alias(f"_new_{c}") for c in value_cols],
        F.col("seq").alias("_new_seq"),
        F.lit(True).alias("_in_source"),
    )
    target = existing.withColumn("_in_target", F.lit(True))
    merged = target.join(source, key, "full_outer")
    in_source = F.coalesce(F.col("_in_source"), F.lit(False))
    in_target = F.coalesce(F.col("_in_target"), F.lit(False))
    wins = in_source & (F.col("last_seq").isNull() | (F.col("_new_seq") > F.col("last_seq")))
    return merged.select(
        F.col(key),
        *[F.when(wins, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in value_cols],
        F.when(in_target, F.col("created_at")).otherwise(ts).alias("created_at"),
        F.when(wins, ts).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(wins, F.col("_new_seq")).otherwise(F.col("last_seq")).alias("last_seq"),
    )


def customer_upsert(existing: DataFrame, decoded: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """The customer dimension after merging the decoded messages (type 1), with ``last_seq``."""
    latest = latest_by_arrival(customer_changes_source(decoded), CUSTOMER_KEY, CUSTOMER_VALUES)
    return type1_merge(existing, latest, CUSTOMER_KEY, CUSTOMER_VALUES, load_ts)


def product_upsert(existing: DataFrame, decoded: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """The product dimension after merging the decoded messages (type 1), with ``last_seq``."""
    latest = latest_by_arrival(product_changes_source(decoded), PRODUCT_KEY, PRODUCT_VALUES)
    return type1_merge(existing, latest, PRODUCT_KEY, PRODUCT_VALUES, load_ts)
