"""Near duplicates by an exact similarity join on word shingles.

A document is the set of its runs of five words.  Two documents are linked when
their sets' Jaccard similarity is 0.8 or more.  The join is size-aware:

* Sets are read in one common order, rare shingles first.  Sets as similar as
  that must share at least c of the first ``n - ceil(0.8 n) + c`` shingles.
* Small sets are joined on every subset of fixed size (c = 2) of those first
  shingles: few keys, and hardly ever one in common by chance.
* Large sets have too many subsets; they scan the inverted lists of single
  shingles (c = 1), on which the smaller sets within their reach are listed too.
* The boundary between the two is where the estimated cost of both is least.

Equal sets are joined by identity first, so copies cost nothing.  Every set is
first compared with one plausible end of its lists, which connects large groups
of near copies without listing their pairs; only sets that are then still apart
are compared with each other.  Candidates pass a bound on the size
of their difference and are verified on their whole sets.  No link between
groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.components import components
from orderstar.llm.words import forget, limit_batches, scan_texts, slices, split_words
from orderstar.session import stage

SHINGLE = 5

#: Counters for the common order of shingles: how often each hash range occurs.
#: Collisions only blur the order, which any fixed order could replace.
COUNTERS = 1 << 18

#: What a place in an inverted list costs, in keys: itself, and comparisons with both ends of the list.
SCAN_COST = 3

#: Hash ranges that texts are filtered by before a join; as many numbers are broadcast at most.
TEXT_RANGES = 1 << 20

#: Bits of the parity sketch that bounds the difference of two sets.
PARITY_BITS = 2048

#: Bits of its folded form, which travels with list entries; pairs that pass it meet the whole sketch.
FOLDED_BITS = 512

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], "uint64")


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes.

    A-Z count as a-z.  A text of fewer than five words has one shingle, all its
    words; without words or text there is none.
    """
    words = split_words(texts, lower=True)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words.distinct] or [0], "uint64")[words.codes]
    places = max(0, len(hashes) - SHINGLE + 1)
    rolled = np.zeros(places, "uint64")
    for i, factor in enumerate(_ODD):
        rolled += hashes[i : i + places] * factor
    rolled = _mix(rolled)
    sets = []
    for low, high in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if high - low >= SHINGLE:
            sets.append(np.unique(rolled[low : high - SHINGLE + 1]))
        elif high > low:
            short = (hashes[low:high] * _ODD[: high - low]).sum(dtype="uint64") + np.uint64(high - low)
            sets.append(_mix(np.array([short], "uint64")))
        else:
            sets.append(np.zeros(0, "uint64"))
    return sets


def parity_sketch(held: np.ndarray, bits: int) -> np.ndarray:
    """A bit per hash range, set where it holds an odd number of shingles, as 64-bit numbers."""
    odd = np.bincount((held >> np.uint64(40)).astype("int64") % bits, minlength=bits) & 1
    return np.packbits(odd.astype("uint8")).view("int64")


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many sets hold a shingle of each hash range, over all documents: COUNTERS numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        total = np.zeros(COUNTERS, "int64")
        for batch in batches:
            for part in slices(batch):
                held = np.concatenate(shingle_sets(part["text"]))
                total += np.bincount((held % np.uint64(COUNTERS)).astype("int64"), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"range": used, "n": total[used]})

    counts = limit_batches(docs).select("text").mapInArrow(count, "range long, n long").groupBy("range").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    total = np.zeros(COUNTERS, "int64")
    total[found["range"].to_numpy(dtype="int64")] = found["n"]
    return total


def describe_sets(docs: DataFrame, percent: int) -> DataFrame:
    """One row per document: doc_id, mark (hash of its text), n (set size), set_id, keys, parity and wide.

    ``set_id`` is equal for equal sets (null for empty ones), ``keys`` are the
    first shingles in the common order that can matter, and ``parity`` has a bit
    per hash range, set where the range holds an odd number of the set's shingles.
    ``wide`` is the same with a bit per shingle or more, for sets too large for ``parity``.
    """
    counts = shingle_counts(docs)

    def describe(texts: pa.Array) -> dict[str, list]:
        forget()
        made: dict[str, list] = {name: [] for name in added}
        for held in shingle_sets(texts):
            n = len(held)
            often = counts[(held % np.uint64(COUNTERS)).astype("int64")]
            first = min(n, n - -(-percent * n // 100) + 2)
            order = np.lexsort((held, often))[:first]
            whole = _mix(np.array([_mix(held).sum(dtype="uint64") + np.uint64(n)], "uint64"))
            made["n"].append(n)
            made["set_id"].append(int(whole.view("int64")[0]) if n else None)
            made["keys"].append(held[order].view("int64"))
            made["parity"].append(parity_sketch(held, PARITY_BITS))
            made["wide"].append(parity_sketch(held, 1 << (n - 1).bit_length()) if n > PARITY_BITS else None)
        return made

    added = {"n": "long", "set_id": "long", "keys": "array<long>", "parity": "array<long>", "wide": "array<long>"}
    marked = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    return scan_texts(marked, added, describe, keep=("doc_id", "mark"))


def size_boundary(sets: DataFrame, percent: int) -> int:
    """The set size from which scanning lists is cheaper than enumerating subsets, over all sets together."""
    sizes = sets.filter("n >= 4").groupBy("n").agg(F.count("*").alias("sets")).orderBy("n")
    table = sizes.toPandas()  # a row per distinct set size
    if table.empty:
        return 0
    n = table["n"].to_numpy()
    first = n - -(-percent * n // 100) + 2
    subsets = (table["sets"] * first * (first - 1) / 2).to_numpy()
    scans = (table["sets"] * (first - 1) * SCAN_COST).to_numpy()
    bounds = np.append(n, n[-1] + 1)
    enumerated = np.concatenate([[0], np.cumsum(subsets)])
    scanned = np.concatenate([[0], np.cumsum(scans)])
    listed = scanned[-1] - scanned[np.searchsorted(n, -(-percent * bounds // 100))]
    return int(bounds[np.argmin(enumerated + listed)])


def _keys(boundary: int, percent: int) -> Column:
    """The join keys of a set: subsets if it is small, single shingles if a large set can reach it."""
    pairs = F.flatten(
        F.transform(
            "keys", lambda a, i: F.transform(F.slice("keys", i + 2, F.size("keys")), lambda b: F.xxhash64(a, b))
        )
    )
    none = F.array().cast("array<long>")
    small = F.when(F.col("n") < boundary, pairs).otherwise(none)
    single = F.slice("keys", 1, F.greatest(F.size("keys") - 1, F.lit(1)))
    return F.concat(small, F.when(F.col("n") * 100 >= boundary * percent, single).otherwise(none))


def _folded(parity: str) -> Column:
    """The parity sketch over fewer, wider hash ranges."""
    step = FOLDED_BITS // 64
    return F.array(
        *[reduce(Column.bitwiseXOR, (F.col(parity)[j] for j in range(i, PARITY_BITS // 64, step))) for i in range(step)]
    )


def _apart(a: str, b: str, bits: int) -> Column:
    """In how many of their ``bits`` the parity sketches of two sets differ."""
    return sum(F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(bits // 64))


def _plausible(a: str, b: str, percent: int, bits: int) -> Column:
    """Whether the sizes and parity sketches of two sets allow a link.

    The parities differ in at most as many bits as the sets have shingles apart,
    and linked sets have at most (100 - p) / (100 + p) of both sizes apart.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    alike = _apart(a, b, bits) * (100 + percent) <= (n + m) * (100 - percent)
    return (n * percent <= m * 100) & (m * percent <= n * 100) & alike


def _sketched(pairs: DataFrame, about: DataFrame, percent: int, bits: int) -> DataFrame:
    """(a, b, apart): the ``pairs`` of set ids whose sketches in ``about`` allow a link."""
    x, y = about.alias("x"), about.alias("y")
    both = pairs.join(x, F.col("a") == F.col("x.set_id")).join(y, F.col("b") == F.col("y.set_id"))
    return both.filter(_plausible("x", "y", percent, bits)).select("a", "b", _apart("x", "y", bits).alias("apart"))


def _wide_apart(a: str, b: str) -> Column:
    """In how many bits two wide sketches differ, the longer one folded to the other's length.

    Sets near enough in size to be linked have sketches of the same length or twice that.
    """
    x, y = F.col(f"{a}.wide"), F.col(f"{b}.wide")
    size = F.least(F.size(x), F.size(y))
    part = lambda sketch, i: F.get(sketch, i).bitwiseXOR(F.coalesce(F.get(sketch, i + size), F.lit(0).cast("long")))
    differ = lambda total, i: total + F.bit_count(part(x, i).bitwiseXOR(part(y, i)))
    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), differ)


def likely_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of set ids but those of large sets that wide sketches prove too different.

    A sketch has a sixty-fourth of its set's size or little more, and spares most of the sets that are not linked.
    """
    large = sets.filter("wide is not null").groupBy("set_id").agg(F.first("n").alias("n"), F.first("wide").alias("wide"))
    large = stage(large, "set-sketches")
    x, y = large.alias("x"), large.alias("y")
    both = pairs.join(x, F.col("a") == F.col("x.set_id"), "left").join(y, F.col("b") == F.col("y.set_id"), "left")
    alike = _wide_apart("x", "y") * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)
    return both.filter(F.col("x.n").isNull() | F.col("y.n").isNull() | alike).select("a", "b")


def verify(pairs: DataFrame, docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of set ids whose whole sets are similar enough."""
    pairs = stage(likely_pairs(pairs, sets, percent), "set-pairs")
    ids = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    owner = F.min(F.struct("doc_id", "mark")).alias("owner")  # any text with that set
    chosen = stage(sets.join(ids, "set_id", "left_semi").groupBy("set_id").agg(owner), "set-owners")
    # Only texts in the hash ranges of the chosen ones need to be shuffled.
    ranges = chosen.select(F.pmod("owner.mark", F.lit(TEXT_RANGES)).alias("range")).distinct()
    inside = F.pmod(F.xxhash64("text"), F.lit(TEXT_RANGES)) == F.col("range")
    same = F.col("doc_id").eqNullSafe(F.col("owner.doc_id")) & (F.xxhash64("text") == F.col("owner.mark"))
    texts = docs.select("doc_id", "text").join(F.broadcast(ranges), inside, "left_semi")
    texts = texts.join(chosen, same).select("set_id", "text")

    def read(texts: pa.Array) -> dict[str, list]:
        return {"shingles": [held.view("int64") for held in shingle_sets(texts)]}

    held = stage(scan_texts(texts, {"shingles": "array<long>"}, read, keep=("set_id",)), "set-shingles")
    a, b = (held.select(F.col("set_id").alias(x), F.col("shingles").alias(f"{x}_held")) for x in "ab")
    both = F.size(F.array_intersect("a_held", "b_held"))
    union = F.size("a_held") + F.size("b_held") - both
    return pairs.join(a, "a").join(b, "b").filter(both * 100 >= union * percent).select("a", "b")


def shared_lists(listed: DataFrame) -> DataFrame:
    """(key, set_id, low, high): the rows of ``listed`` (set_id, key) whose key more than one set has, and its least and greatest.

    Most keys belong to one set.  Rows are dealt by key once, for finding the ends and for joining them.
    """
    listed = listed.filter("key is not null").repartition("key")
    ends = listed.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).filter("low <> high")
    return listed.join(ends, "key").distinct()


def link_sets(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, root): the components of different sets that links connect, by set id."""
    keyed = sets.filter("n >= 4").select("set_id", _keys(size_boundary(sets, percent), percent).alias("keys"))
    listed = stage(shared_lists(keyed.select("set_id", F.explode("keys").alias("key"))), "set-lists")

    about = sets.filter("n >= 4").groupBy("set_id").agg(F.first("n").alias("n"), F.first("parity").alias("parity"))
    about = stage(about, "set-sketches")
    brief = stage(about.select("set_id", "n", _folded("parity").alias("parity")), "set-sketches")
    to_ends = listed.select(F.col("set_id").alias("a"), F.explode(F.array("low", "high")).alias("b")).filter("a <> b")
    to_ends = to_ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    near = _sketched(to_ends, brief, percent, FOLDED_BITS).select("a", "b")
    near = _sketched(near, about, percent, PARITY_BITS)
    near = near.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    links = stage(verify(near, docs, sets, percent), "set-links")
    groups = components(links)

    # Lists that still hold more than one group: the likeliest link of each set, then every one that is left.
    # Groups only grow, so what is left is among the pairs found first.
    apart = stage(_sketched(_across_groups(listed, groups, brief, percent), about, percent, PARITY_BITS), "set-apart")
    for every in (False, True):
        pairs = _between_groups(apart, groups) if every else apart.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
        more = stage(verify(pairs.select("a", "b"), docs, sets, percent), "set-links")
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = components(links)
    return groups


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of set ids that are not in one group."""
    for end in "ab":
        place = groups.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        pairs = pairs.join(place, end, "left")
    return pairs.filter(F.coalesce("a_root", "a") != F.coalesce("b_root", "b"))


def _across_groups(listed: DataFrame, groups: DataFrame, brief: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between sets of different groups that share a list, as far as folded sketches allow them."""
    placed = listed.select("key", "set_id").join(groups, F.col("set_id") == F.col("node"), "left")
    placed = placed.select("key", "set_id", F.coalesce("root", "set_id").alias("root"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    placed = stage(placed.join(mixed.select("key"), "key", "left_semi").join(brief, "set_id"), "set-apart")
    x, y = placed.alias("x"), placed.alias("y")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.root") != F.col("y.root"))
    across = x.join(y, apart & _plausible("x", "y", percent, FOLDED_BITS))
    return across.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group (doc_id, text) by links of at least ``percent`` % Jaccard similarity.

    Returns one row per row of ``docs``: doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links.  Documents without words have no
    shingles and are linked with nothing; so is a null doc_id only with others.
    """
    sets = stage(describe_sets(docs.select("doc_id", "text"), percent), "sets")
    groups = link_sets(docs, sets, percent)
    members = sets.select("doc_id", "n", "set_id").join(groups, F.col("set_id") == F.col("node"), "left")
    members = stage(members.select("doc_id", "n", F.coalesce("root", "set_id").alias("root")), "set-members")
    firsts = members.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    return members.join(firsts, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group of linked documents, the one with the smallest doc_id stays.

    Rows without doc_id cannot stand for a group and stay.
    """
    groups = similar_documents(docs, percent)
    others = stage(groups.filter("component_id <> doc_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
