"""Order facts: rows from decoded messages, appends, the change feed, unique orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar import schemas as S
from orderstar.functions.clock import wall_clock
from orderstar.operators import messages

FACT_VALUE_COLUMNS = ["order_id", "order_timestamp", "customer_id", "product_id", "date_id", "quantity", "total_amount"]


def fact_rows(decoded: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """One fact row per loadable message, with its ``seq`` and ``created_at = load_ts``."""
    return messages.loadable(decoded).select(
        "seq", *FACT_VALUE_COLUMNS, wall_clock(load_ts).alias("created_at")
    )


def change_feed(facts: DataFrame, since: dt.datetime) -> DataFrame:
    """Fact rows created after ``since``, each reported as an insert.

    The fact table only ever receives inserts, so the feed is a filter on
    ``created_at``; it reaches the parquet scan as a pushed-down predicate.
    Reading again with ``since`` set to the greatest ``created_at`` seen
    returns every later row exactly once.
    """
    return facts.where(F.col("created_at") > wall_clock(since)).select(
        *S.FACT_COLUMNS, F.lit("INSERT").alias("change_type")
    )


def _first_per_order(lines: DataFrame) -> DataFrame:
    """The line with the smallest seq of each order id; combines on each task before the shuffle."""
    line = F.struct(*[F.col(c) for c in ["seq", *FACT_VALUE_COLUMNS]])
    firsts = lines.groupBy("order_id").agg(F.min_by(line, F.col("seq")).alias("_w"))
    return firsts.select("order_id", *[F.col(f"_w.{c}").alias(c) for c in ["seq", *FACT_VALUE_COLUMNS[1:]]])


def admitted(candidates: DataFrame, known_order_ids: DataFrame) -> DataFrame:
    """Of all candidates, the first arrival of each order id that ``known_order_ids`` (the fact table) lacks."""
    known = known_order_ids.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return _first_per_order(candidates).join(known, "order_id", "left_anti").select(
        "order_id", "seq", "order_timestamp", "customer_id", "product_id", "date_id", "quantity", "total_amount"
    )


def first_arrivals(decoded: DataFrame, known_order_ids: DataFrame | None = None) -> DataFrame:
    """Opt-in unique-order rule: each order id once, the smallest seq wins.

    Order ids found in ``known_order_ids`` (the fact table) are skipped.
    """
    lines = messages.loadable(decoded)
    return _first_per_order(lines) if known_order_ids is None else admitted(lines, known_order_ids)
