"""Document fingerprints from closed syncmers.

A text is read as a sequence of units (words; longer runs of characters in
pieces of 16).  Of every K consecutive units, the smallest hash of S
neighbouring units inside is found; if it lies at either edge, the K units are
an anchor.  Whether a place is an anchor depends on its own K units alone, so
texts that share a passage share its anchors wherever the passage stands.  A
fingerprint holds every anchor with its place, so shared passages can be matched
by position, and the likeness of two fingerprints is the share of distinct
anchors that both texts have.

Everything is built-in Spark functions.  The work per text is linear in its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNIT = r"[^\x20\x09-\x0D]{1,16}"
K = 5
S = 2


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _closed(inner: Column, i: Column) -> Column:
    """Whether the K units from place i have their smallest inner hash at an edge."""
    at = [F.get(inner, i + j) for j in range(K - S + 1)]
    return F.least(at[0], at[-1]) <= F.least(*at[1:-1])


def anchors(text: Column) -> Column:
    """The anchor hash at each place (unit, from 0) of a text, null where there is no anchor.

    A text in which no place is closed (few words) has one anchor at its start,
    for all its units together; a text without words, or null, has no places.
    """
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0))
    hashes = F.transform(units, lambda unit: F.xxhash64(unit))

    def of_hashes(h: Column) -> Column:
        inner = F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1)))

        def of_inner(g: Column) -> Column:
            return F.transform(
                F.slice(h, 1, F.greatest(F.size(h) - (K - 1), F.lit(0))),
                lambda x, i: F.when(_closed(g, i), F.hash(x, *[F.get(h, i + j) for j in range(1, K)])),
            )
        found = _let(inner, of_inner)
        whole = F.when(F.size(h) > 0, F.array(F.hash(h))).otherwise(F.array().cast("array<int>"))
        return _let(found, lambda a: F.when(F.exists(a, lambda x: x.isNotNull()), a).otherwise(whole))

    return _let(hashes, of_hashes)


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors, 0 to 1: of the distinct anchors of both together, those in both.

    Two texts without words are alike (1.0); such a text is unlike any other (0.0).
    """
    a, b = F.array_compact(a), F.array_compact(b)
    sizes = F.struct(F.size(F.array_intersect(a, b)).alias("common"), F.size(F.array_union(a, b)).alias("all"))
    return _let(sizes, lambda n: F.when(n["all"] > 0, n["common"] / n["all"]).otherwise(1.0))


def as_text(found: Column) -> Column:
    """A fingerprint as text: ``place:hash`` of every anchor in order, comma-separated."""
    return F.array_join(F.transform(found, lambda x, i: F.concat(i.cast("string"), F.lit(":"), x.cast("string"))), ",")


def with_next(docs: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add to each row ``next``: a struct of the row with the next smaller ``key`` (after the smallest: the largest).

    Rows are ordered within ranges of the key that hold about equally many
    rows.  Each range gets a guest: the largest row of the range below, which
    follows its smallest one.  Rows without key come last in a range of their
    own and have no next row beyond it; repeated keys follow each other.
    """
    steps = [i / buckets for i in range(1, buckets)] or [0.5]
    found = docs.agg(F.percentile_approx(key, steps, 100 * buckets).alias("cuts")).first().cuts or []
    cuts = F.array(*[F.lit(x) for x in sorted(set(found))]).cast("array<bigint>")
    bucket = F.when(F.col(key).isNull(), -1).otherwise(F.size(F.filter(cuts, lambda c: c <= F.col(key))))

    # One row per range: its largest key, and the range in which that row is a guest.
    order = Window.orderBy("bucket")
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = docs.select(key).filter(F.col(key).isNotNull()).groupBy(bucket.alias("bucket")).agg(F.max(key).alias("top"))
    tops = tops.select("top", F.coalesce(F.lead("bucket").over(order), F.first("bucket").over(everywhere)).alias("host"))

    rows = docs.select(F.struct(*docs.columns).alias("row"), bucket.alias("bucket"))
    rows = rows.join(F.broadcast(tops), F.col(f"row.{key}") == F.col("top"), "left")  # at most ``buckets`` rows
    home = F.struct(F.col("bucket"), F.lit(False).alias("guest"))
    away = F.struct(F.col("host").alias("bucket"), F.lit(True).alias("guest"))
    places = F.when(F.col("host").isNull(), F.array(home)).otherwise(F.array(home, away))
    rows = rows.select("row", F.inline(places))
    following = Window.partitionBy("bucket").orderBy("guest", F.col(f"row.{key}").desc())
    rows = rows.withColumn("next", F.lead("row").over(following)).filter(~F.col("guest"))
    return rows.select("row.*", "next")


def edit_likeness(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Fingerprints of (doc_id, text) and of an edited copy of each text, with their likeness.

    The edit replaces the last third of the characters by the start of the next
    document's text, in descending order of doc_id.  ``buckets`` ranges of doc_id
    are ordered apart, by default two for each shuffle partition.
    """
    buckets = buckets or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = own.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("anchors", anchors(F.col("text")))
    paired = with_next(own, "doc_id", buckets)
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third),
        F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), third),
    )
    paired = paired.select("doc_id", "n_chars", "anchors", F.col("next.anchors").alias("next"), edited.alias("edited"))
    paired = paired.select("*", anchors(F.col("edited")).alias("edited_anchors"))
    none = F.array().cast("array<int>")
    return paired.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("anchors")).alias("fingerprint"),
        as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.coalesce("next", none)).alias("near_next"),
    )
