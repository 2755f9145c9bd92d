"""Sharding by extendible hashing.

A row's place is a 64-bit hash.  All rows start in one bucket; a bucket that
exceeds the byte limit splits on the next bit of the hash, and only such
buckets do, until every shard fits.  A shard is named by the hash bits that
its rows share ("0110"; the empty name is the only shard of a small table).

Splitting works on sums of bytes over hash prefixes, never on the rows, and
each pass over the rows settles ``STEP`` more bits for what is still too large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.session import new_run_dir, stage

STEP = 15
DEPTH = 60


def prefix(code: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit code, as a number."""
    return F.shiftrightunsigned(code, 64 - depth) if depth else F.lit(0).cast("long")


def shard_directory(rows: DataFrame, limit: int) -> DataFrame:
    """The shards of ``rows`` (code, n_bytes): depth, prefix and shard_bytes, one row each.

    Only rows with one and the same code can still exceed ``limit`` together,
    at depth 60; ``slices`` then says over how many parts they are spread.
    """
    done, known = [], 0
    too_large = None
    while known < DEPTH:
        upto = known + STEP
        sums = rows.select(prefix(F.col("code"), upto).alias("path"), "n_bytes")
        if too_large is not None:
            sums = sums.withColumn("prefix", F.shiftright("path", STEP)).join(too_large, "prefix", "left_semi")
        sums = stage(sums.groupBy("path").agg(F.sum("n_bytes").alias("n_bytes")), "shard-sums")
        for depth in range(known + (known > 0), upto + 1):
            level = sums.groupBy(F.shiftright("path", upto - depth).alias("prefix")).agg(
                F.sum("n_bytes").alias("shard_bytes")
            )
            if too_large is not None:
                parents = too_large.withColumnRenamed("prefix", "parent")
                split = F.shiftright("prefix", 1 if depth > 0 else 0) == F.col("parent")
                level = level.join(parents, split, "left_semi")
            level = stage(level.withColumn("depth", F.lit(depth)), "shard-level")
            fits = F.col("shard_bytes") <= limit if depth < DEPTH else F.lit(True)
            done.append(level.filter(fits))
            too_large = level.filter(~fits).select("prefix")
            if too_large.isEmpty():
                known = DEPTH
                break
        known = max(known, upto)
    slices = F.greatest(F.lit(1), F.ceil(F.col("shard_bytes") * 2 / limit))
    slices = F.when(F.col("shard_bytes") > limit, slices).otherwise(1)
    directory = reduce(DataFrame.unionByName, done).withColumn("slices", slices.cast("long"))
    return stage(directory, "shard-directory")


def assign_shards(docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` with its place: columns row (a struct), shard, shard_bytes and n_bytes.

    The hash covers key and text, so rows that repeat a key still part.  Rows
    alike in both are numbered apart if they exceed the limit together; a single
    row above the limit makes a shard of its own.  Null texts have no bytes.
    """
    row = docs.select(F.struct(*docs.columns).alias("row"))
    coded = row.withColumn("code", F.xxhash64(f"row.{key}", f"row.{text}")).withColumn(
        "n_bytes", F.coalesce(F.octet_length(f"row.{text}"), F.lit(0)).cast("long")
    )
    directory = shard_directory(stage(coded.select("code", "n_bytes"), "shard-codes"), limit)
    depths = [x.depth for x in directory.select("depth").distinct().orderBy("depth").collect()]  # 61 at most
    places = F.array(*[F.struct(F.lit(d).alias("depth"), prefix(F.col("code"), d).alias("prefix")) for d in depths])
    placed = coded.select("row", "n_bytes", F.inline(places)) if depths else coded.crossJoin(directory.limit(0))
    placed = placed.join(directory, ["depth", "prefix"]) if depths else placed
    bits = F.when(F.col("depth") > 0, F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))).otherwise("")
    part = F.pmod(F.monotonically_increasing_id(), F.col("slices"))
    name = F.when(F.col("slices") > 1, F.concat(bits, F.lit("."), part)).otherwise(bits)
    named = placed.select("row", name.alias("shard"), "slices", "shard_bytes", "n_bytes")
    if not directory.filter("slices > 1").isEmpty():
        # Only rows that are alike and too large together meet again, to add up what each slice holds.
        held = F.sum("n_bytes").over(Window.partitionBy("shard"))
        named = named.filter("slices = 1").unionByName(named.filter("slices > 1").withColumn("shard_bytes", held))
    return named.drop("slices")


def write_shards(docs: DataFrame, limit: int, label: str = "shards") -> str:
    """Write ``docs`` as one Parquet folder per shard (``shard=b0110``) and return the folder of all.

    Rows keep their columns, other than ones named (in any case) like the three that are added:
    shard, n_bytes and shard_bytes.  A shard that is large for one task is written by several.
    """
    path = new_run_dir(docs.sparkSession, label) + "/shards"
    placed = assign_shards(docs, limit)
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "shard_bytes", "n_bytes")]
    named = placed.select(*columns, "n_bytes", "shard_bytes", F.concat(F.lit("b"), "shard").alias("shard"))
    named.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return path
