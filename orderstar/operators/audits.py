"""Data-quality audits of the star schema: primary and foreign keys.

The star tables declare keys that nothing enforces, so these audits report
violations instead.  Each one aggregates per key first (partial aggregation
on every task), so a hot key costs one row per task before any shuffle, and
joins only the reduced key sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared primary key of each star table.
PRIMARY_KEYS = {
    "fact_orders": "order_id",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_date": "date_id",
}

# Foreign keys of the fact table: dimension name, fact column, dimension table.
FOREIGN_KEYS = (
    ("customer", "customer_id", "dim_customer"),
    ("product", "product_id", "dim_product"),
    ("date", "date_id", "dim_date"),
)


def _key_text(col: Column) -> Column:
    """A key as text; dates as yyyy-MM-dd."""
    return col.cast("string")


def key_counts(table: DataFrame, key: str) -> DataFrame:
    """Rows per key value, the null key included as its own group."""
    return table.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("row_count"))


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values stored more than once, and null keys, per star table.

    One row per table and repeated key value, plus one row with a null
    ``key_value`` for a table holding null keys.
    """
    parts = []
    for name, key in PRIMARY_KEYS.items():
        counts = key_counts(tables[name], key)
        bad = counts.where(F.col("_key").isNull() | (F.col("row_count") > 1))
        parts.append(
            bad.select(F.lit(name).alias("table_name"), _key_text(F.col("_key")).alias("key_value"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null foreign key has no row in its dimension.

    Facts are counted per key value before the anti join, so the join sees
    one row per distinct key rather than one per fact line.
    """
    facts = tables["fact_orders"]
    parts = []
    for dim_name, col, table in FOREIGN_KEYS:
        per_key = (
            facts.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("_key"))
            .agg(F.count(F.lit(1)).alias("fact_rows"))
        )
        stored = tables[table].select(F.col(col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
        orphans = per_key.join(stored, "_key", "left_anti")
        parts.append(
            orphans.select(F.lit(dim_name).alias("dimension"), _key_text(F.col("_key")).alias("key_value"), "fact_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Eleven checks in one summary: repeated and null keys per table, orphans per link.

    Every check is present, with 0 when clean.
    """
    parts = []
    for name, key in PRIMARY_KEYS.items():
        counts = key_counts(tables[name], key)
        summary = counts.agg(
            F.count(F.when(F.col("_key").isNotNull() & (F.col("row_count") > 1), F.lit(1))).alias("dup"),
            F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("row_count"))), F.lit(0)).alias("nulls"),
        )
        parts.append(
            summary.select(
                F.explode(
                    F.array(
                        F.struct(F.lit(f"duplicate_keys:{name}").alias("check_name"), F.col("dup").cast("bigint").alias("violations")),
                        F.struct(F.lit(f"null_keys:{name}").alias("check_name"), F.col("nulls").cast("bigint").alias("violations")),
                    )
                ).alias("c")
            ).select("c.*")
        )
    orphans = orphan_facts(tables)
    for dim_name, _, _ in FOREIGN_KEYS:
        total = orphans.where(F.col("dimension") == dim_name).agg(
            F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("bigint").alias("violations")
        )
        parts.append(total.select(F.lit(f"orphans:{dim_name}").alias("check_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
