"""Removing the identity of customers who stopped ordering."""

from __future__ import annotations

import datetime as dt
import hashlib
import secrets

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.clock import wall_clock


def dormant_customers(facts: DataFrame, decoded: DataFrame, before: dt.datetime) -> DataFrame:
    """Customers whose last order is earlier than ``before`` and whom no message of ``decoded`` names.

    Returns customer_id, last_order_at and fact_rows.  Customers without a dated
    fact row are not dormant.
    """
    last = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_timestamp").alias("last_order_at"), F.count(F.lit(1)).alias("fact_rows")
    )
    heard = decoded.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return last.where(F.col("last_order_at") < wall_clock(before)).join(heard, "customer_id", "left_anti")


def with_new_ids(dormant: DataFrame) -> DataFrame:
    """(customer_id, new_id): a new id of 32 characters for each dormant customer.

    New ids are keyed hashes.  The key is drawn for this call and lives only in the
    function sent to the tasks, so a task that runs again after a lost executor
    gives the same ids, no table of old and new ids is ever stored, and nobody can
    work out one from the other once the job has ended.
    """
    key = secrets.token_bytes(32)

    @F.pandas_udf("string")
    def new_id(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hashlib.blake2b(i.encode(), key=key, digest_size=16).hexdigest())

    return dormant.select("customer_id", new_id("customer_id").alias("new_id"))


def replace_ids(table: DataFrame, new_ids: DataFrame, erase: tuple[str, ...] = ()) -> DataFrame:
    """``table`` with the ids of ``new_ids`` replaced, and the columns ``erase`` null in those rows."""
    joined = table.join(new_ids, "customer_id", "left")
    known = F.col("new_id").isNull()
    changed = {"customer_id": F.coalesce("new_id", "customer_id"), **{c: F.when(known, F.col(c)) for c in erase}}
    return joined.select(*[changed.get(c, F.col(c)).alias(c) for c in table.columns])
