"""Repairs of stored tables: keys that are not unique, reloaded facts, labels in several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.facts import FACT_VALUE_COLUMNS

#: Copies of a row that are written out at a time.
COPIES_AT_ONCE = 1_000


def last_loaded(dimension: DataFrame, key: str) -> DataFrame:
    """One whole row per ``key``, the last loaded, and ``copies``: the rows that had that key.

    The greatest ``updated_at`` wins, then the greatest ``created_at``, null being
    the oldest; of rows that tie in both, any one stays.
    """
    row = F.struct(*[F.col(c) for c in dimension.columns])
    kept = dimension.groupBy(key).agg(
        F.max_by(row, F.struct("updated_at", "created_at")).alias("_row"), F.count(F.lit(1)).alias("copies")
    )
    return kept.select(*[F.col(f"_row.{c}").alias(c) for c in dimension.columns], "copies")


def removed_rows(dimension: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``dimension`` that ``kept`` lacks, exact copies counted one by one."""
    return dimension.exceptAll(kept.select(*dimension.columns))


def find_reloads(facts: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Each distinct fact row with its ``copies``, its line's ``first_loaded_at`` and ``line_rows``, and whether it ``stays``.

    Rows are the same line when all but ``created_at`` is equal, null being equal to
    null.  An order can truly hold equal lines, which load within seconds; a line
    that appears again ``gap_seconds`` or more after its first load is a reload, and
    so is every further copy with the same load time.  Copies are counted before
    lines are brought together, so a line stored very often costs one row per load.
    Both sides of the join use the same counted rows, copies included, so that
    Spark reads and shuffles ``facts`` once for both.
    """
    loads = facts.groupBy(*FACT_VALUE_COLUMNS, "created_at").agg(F.count(F.lit(1)).alias("copies"))
    firsts = (
        loads.groupBy(*FACT_VALUE_COLUMNS)
        .agg(F.min("created_at").alias("first_loaded_at"), F.sum("copies").alias("line_rows"))
        .where("line_rows > 1")
        .select(*[F.col(c).alias(f"_{c}") for c in FACT_VALUE_COLUMNS], "first_loaded_at", "line_rows")
    )
    same = F.lit(True)
    for c in FACT_VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    first = F.coalesce("first_loaded_at", "created_at")
    late = (F.col("created_at") > first) & (F.col("created_at") >= first + F.make_dt_interval(secs=F.lit(gap_seconds)))
    return loads.join(firsts, same, "left").select(
        *FACT_VALUE_COLUMNS,
        "created_at",
        "copies",
        first.alias("first_loaded_at"),
        (~F.coalesce(late, F.lit(False))).alias("stays"),
        F.coalesce("line_rows", F.lit(1)).alias("line_rows"),
    )


def each_copy(found: DataFrame) -> DataFrame:
    """Every row of ``found`` as often as its ``copies`` say, spread in runs so that no array holds them all."""
    runs = found.withColumn("_start", F.explode(F.sequence(F.lit(1), "copies", F.lit(COPIES_AT_ONCE))))
    end = F.least("copies", F.col("_start") + (COPIES_AT_ONCE - 1))
    return runs.withColumn("_copy", F.explode(F.sequence("_start", end))).select(*found.columns)


def reload_report(found: DataFrame) -> DataFrame:
    """One row per line that loses rows: how many stay and how many go."""
    kept = F.count_if("stays")
    return (
        found.groupBy(*FACT_VALUE_COLUMNS)
        .agg(F.min("first_loaded_at").alias("first_loaded_at"), kept.alias("kept_rows"), (F.sum("copies") - kept).alias("removed_rows"))
        .where("removed_rows > 0")
    )


def label_key(spelling: Column) -> Column:
    """What all spellings of a label share: letters in lower case, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(spelling), r"\p{IsWhite_Space}+", " "))


def label_spellings(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every spelling of a region or category, the standard one of its label, and the rows that hold it.

    The standard is the spelling most rows hold; of equally frequent ones the smallest.
    """
    regions = customers.select(F.lit("customer_region").alias("attribute"), F.col("customer_region").alias("spelling"))
    categories = products.select(F.lit("category").alias("attribute"), F.col("category").alias("spelling"))
    counted = (
        regions.unionByName(categories)
        .where(F.col("spelling").isNotNull())
        .groupBy("attribute", "spelling")
        .agg(F.count(F.lit(1)).alias("dimension_rows"))
        .withColumn("_label", label_key(F.col("spelling")))
    )
    best = F.min_by("spelling", F.struct(-F.col("dimension_rows"), F.col("spelling")))
    standards = counted.groupBy("attribute", "_label").agg(best.alias("standard"))
    return counted.join(standards, ["attribute", "_label"]).select("attribute", "spelling", "standard", "dimension_rows")


def with_standard_labels(dimension: DataFrame, attribute: str, spellings: DataFrame) -> DataFrame:
    """``dimension`` with every spelling of ``attribute`` replaced by its standard."""
    changed = spellings.where((F.col("attribute") == attribute) & (F.col("spelling") != F.col("standard")))
    changed = changed.select(F.col("spelling").alias("_spelling"), F.col("standard").alias("_standard"))
    joined = dimension.join(changed, F.col(attribute) == F.col("_spelling"), "left")
    label = F.coalesce("_standard", attribute).alias(attribute)
    return joined.select(*[label if c == attribute else F.col(c) for c in dimension.columns])
