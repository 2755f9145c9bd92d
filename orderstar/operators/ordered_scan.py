"""Change detection along each key's events, without one task per key.

Slowly changing dimensions need, for every event, the previous event of the
same key in (time, seq) order.  A window partitioned by the key alone would
put all events of a key in one task, and one reseller account may hold a
third of all messages.  So the scan runs in two levels:

1. events are split into (key, time bucket) groups (an hour by default) and
   compared with their predecessor inside the group with ``lag``;
2. each group is summarised by its first and last event (``min_by`` /
   ``max_by``, combined per task before the shuffle), and a window over these
   summaries, which hold one row per key and bucket, carries the last
   values of the previous bucket to the first event of the next one,
   numbers the versions across buckets and finds each bucket's next change;
3. the summaries are joined back on (key, bucket), so no group is ever
   larger than one key's events in one bucket.

All steps are built-in window and aggregate expressions; nothing leaves the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _same(a: Column, b: Column, fields: list[str]) -> Column:
    """Null-safe equality of two structs with the given fields."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & a.getField(f).eqNullSafe(b.getField(f))
    return cond


def mark_changes(
    events: DataFrame,
    key: str,
    tracked: list[str],
    time_col: str = "order_timestamp",
    seq_col: str = "seq",
    bucket_unit: str = "hour",
) -> DataFrame:
    """Flag each event that changes ``tracked`` versus the key's previous event.

    Adds ``_prev`` (struct of the previous event's values, null for a key's
    first event), ``is_change`` (true for the first event and for every
    event whose values differ from the previous one, null equal to null) and
    ``version`` (1 for the first event, +1 at each change) and
    ``next_change_at`` (the time of the key's next change after this event,
    null if none; for a change event, the end of the version it opens).
    Events are ordered by ``time_col`` then ``seq_col``.
    """
    # Every column but the key and the ordering travels inside _vals (the
    # comparison looks at the tracked fields only), so the rows shuffled for
    # the per-bucket summary and for the detail pass are the same and Spark
    # reuses one exchange for both.
    riders = [c for c in events.columns if c not in (key, time_col, seq_col, *tracked)]
    carried_fields = [*tracked, *riders]
    values = F.struct(*[F.col(c) for c in carried_fields])
    order = F.struct(F.col(time_col), F.col(seq_col))
    others = [key, time_col, seq_col]
    # Events without a key or a time have no place in a key's order; stating
    # that filter here also keeps both branches' plans identical.
    e = (
        events.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .select(*others, values.alias("_vals"))
        .withColumn(BUCKET, F.date_trunc(bucket_unit, F.col(time_col)))
        .where(F.col(BUCKET).isNotNull())
    )
    w_local = Window.partitionBy(key, BUCKET).orderBy(time_col, seq_col)
    local = e.withColumns(
        {"_prev_local": F.lag("_vals").over(w_local), "_rn": F.row_number().over(w_local)}
    ).withColumn(
        "_local_change",
        F.when(F.col("_rn") > 1, ~_same(F.col("_vals"), F.col("_prev_local"), tracked)),
    )

    summary = local.groupBy(key, BUCKET).agg(
        F.min_by("_vals", order).alias("_first_vals"),
        F.max_by("_vals", order).alias("_last_vals"),
        F.min(F.col(time_col)).alias("_first_ts"),
        F.min(F.when(F.col("_local_change"), F.col(time_col))).alias("_first_local_change_ts"),
        F.count(F.when(F.col("_local_change"), F.lit(1))).alias("_local_changes"),
    )
    w_keys = Window.partitionBy(key).orderBy(BUCKET)
    carried = summary.withColumn("_prev_bucket_last", F.lag("_last_vals").over(w_keys)).withColumn(
        "_first_change",
        F.col("_prev_bucket_last").isNull() | ~_same(F.col("_first_vals"), F.col("_prev_bucket_last"), tracked),
    )
    bucket_first_change = F.when(F.col("_first_change"), F.col("_first_ts")).otherwise(
        F.col("_first_local_change_ts")
    )
    carried = carried.withColumns(
        {
            "_versions_before": F.coalesce(
                F.sum(F.col("_local_changes") + F.col("_first_change").cast("int")).over(
                    w_keys.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
            "_next_bucket_change": F.last(bucket_first_change, ignorenulls=True).over(
                Window.partitionBy(key).orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    ).select(key, BUCKET, "_prev_bucket_last", "_first_change", "_versions_before", "_next_bucket_change")

    joined = local.join(carried, [key, BUCKET])
    first_in_bucket = F.col("_rn") == 1
    flagged = joined.withColumns(
        {
            "_prev": F.when(first_in_bucket, F.col("_prev_bucket_last")).otherwise(F.col("_prev_local")),
            "is_change": F.when(first_in_bucket, F.col("_first_change")).otherwise(F.col("_local_change")),
        }
    )
    running = F.sum(F.col("is_change").cast("int")).over(w_local.rowsBetween(Window.unboundedPreceding, 0))
    # What follows is what went before in descending order: such a frame only
    # grows, while one that ends at the last row is computed anew for each row.
    later = Window.partitionBy(key, BUCKET).orderBy(F.desc(time_col), F.desc(seq_col))
    next_in_bucket = F.last(F.when(F.col("is_change"), F.col(time_col)), ignorenulls=True).over(
        later.rowsBetween(Window.unboundedPreceding, -1)
    )
    return flagged.withColumns(
        {
            **{c: F.col("_vals").getField(c) for c in carried_fields},
            "version": (F.col("_versions_before") + running).cast("int"),
            "next_change_at": F.coalesce(next_in_bucket, F.col("_next_bucket_change")),
        }
    ).drop(
        "_vals",
        "_prev_local",
        "_rn",
        "_local_change",
        "_prev_bucket_last",
        "_first_change",
        "_versions_before",
        "_next_bucket_change",
    )


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_order: str,
    right_cols: list[str],
    bucket_unit: str = "hour",
) -> DataFrame:
    """Left as-of join: each left row gets ``right_cols`` of the latest right row of its key.

    "Latest" is the right row with the greatest (``right_time``,
    ``right_order``) at or before the left row's time; a left row with no
    such right row (or a null key or time) gets nulls.  For a type 2 history
    (right time = effective_date, order = version) this is the version valid
    at the left row's time, zero-length versions never chosen.

    No range join and no per-key window: left and right rows are merged in
    (key, time bucket) groups and the latest right row is carried forward
    inside each group; a small per-bucket summary carries it across buckets
    to groups whose first left rows precede any right row in the bucket.
    """
    right_struct = F.struct(*[F.col(c) for c in right_cols])
    left_cols = left.columns
    left_struct = F.struct(*[F.col(c) for c in left_cols])
    placed = left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull())
    unplaced = left.where(F.col(key).isNull() | F.col(left_time).isNull())

    right_rows = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(right_time).cast("timestamp_ntz").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(right_order).cast("bigint").alias("_o"),
        F.lit(None).cast(left.select(left_struct.alias("x")).schema["x"].dataType).alias("_left"),
        right_struct.alias("_right"),
    )
    right_type = right_rows.schema["_right"].dataType
    left_rows = placed.select(
        F.col(key).alias("_k"),
        F.col(left_time).cast("timestamp_ntz").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_o"),
        left_struct.alias("_left"),
        F.lit(None).cast(right_type).alias("_right"),
    )
    merged = left_rows.unionByName(right_rows).withColumn(BUCKET, F.date_trunc(bucket_unit, F.col("_t")))
    w_local = Window.partitionBy("_k", BUCKET).orderBy("_t", "_kind", "_o").rowsBetween(Window.unboundedPreceding, 0)
    filled = merged.withColumn("_local", F.last("_right", ignorenulls=True).over(w_local)).where(F.col("_kind") == 1)

    # Per (key, bucket): the bucket's latest right row, and the buckets that hold left rows.
    right_last = right_rows.withColumn(BUCKET, F.date_trunc(bucket_unit, F.col("_t"))).groupBy("_k", BUCKET).agg(
        F.max_by("_right", F.struct("_t", "_o")).alias("_last"), F.lit(1).alias("_side")
    )
    left_buckets = (
        left_rows.select("_k", F.date_trunc(bucket_unit, F.col("_t")).alias(BUCKET))
        .distinct()
        .select("_k", BUCKET, F.lit(None).cast(right_type).alias("_last"), F.lit(0).alias("_side"))
    )
    w_keys = Window.partitionBy("_k").orderBy(BUCKET, "_side").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        left_buckets.unionByName(right_last)
        .withColumn("_carry", F.last("_last", ignorenulls=True).over(w_keys))
        .where(F.col("_side") == 0)
        .select("_k", BUCKET, "_carry")
    )
    joined = filled.join(carry, ["_k", BUCKET], "left")
    chosen = F.coalesce(F.col("_local"), F.col("_carry"))
    out = joined.select(
        *[F.col(f"_left.{c}").alias(c) for c in left_cols], *[chosen.getField(c).alias(c) for c in right_cols]
    )
    nulls = unplaced.select(*left_cols, *[F.lit(None).cast(right_type[c].dataType).alias(c) for c in right_cols])
    return out.unionByName(nulls)
