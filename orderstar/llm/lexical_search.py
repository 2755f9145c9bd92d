"""Ranked lexical search: the best documents for every item, exactly, by a dual-tree search.

Items and documents are vectors over the items' terms.  Both are put into
hierarchies whose nodes hold the greatest value of each term below them, so the
product of two nodes bounds every score between them.  A pair of nodes whose
bound stays below the weakest k-th score of its items is dropped with all that
lies below; what remains is scored.  All products are whole numbers.

A term is a run of characters other than ASCII ones that are neither letters nor
digits; only A-Z are lower-cased.  Rare terms weigh more, repeats in a document
count less and less, and long documents must hold a term more often.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from orderstar.llm.words import scan_texts, split_words
from orderstar.session import stage

#: Items are searched in blocks of at most so many terms (an item at least).
BLOCK_TERMS = 50_000
#: Cells of the document matrix that a task holds at once.
CELLS = 4_000_000
#: Children of a node.
FAN = 8
#: The commonest terms, whose presence decides which documents share a node.
SORTING_TERMS = 24
#: Scores of items with more terms than this would not be exact as doubles.
DOUBLE_TERMS = 100_000

_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def _folded(texts: pa.Array) -> pa.Array:
    """The texts in lower case (A-Z), with spaces for all that belongs to no term."""
    column = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, "int64")[column.offset : column.offset + len(column) + 1]
    held = memoryview(data)[int(bounds[0]) : int(bounds[-1])].tobytes() if data else b""
    moved = pa.py_buffer(bounds - bounds[0])
    return pa.Array.from_buffers(pa.large_string(), len(column), [None, moved, pa.py_buffer(held.translate(_FOLD))])


def terms_of(text: str | None) -> list[str]:
    """The terms of one text, in order."""
    return (text or "").encode().translate(_FOLD).decode().split(" ") if text else []


def _term_counts(docs: DataFrame, places: dict[str, int]) -> DataFrame:
    """(doc_id, length, terms): all terms' number, and (place, count) pairs of those in ``places``."""
    width = max(len(places), 1)

    def count(texts: pa.Array) -> dict[str, list]:
        words = split_words(_folded(texts))
        place = np.array([places.get(w, -1) for w in words.distinct] or [-1], "int64")
        lengths = np.diff(words.offsets)
        found = place[words.codes] if len(words.codes) else np.zeros(0, "int64")
        doc = np.repeat(np.arange(len(texts)), lengths)
        keys, counts = np.unique((doc * width + found)[found >= 0], return_counts=True)
        pairs = np.column_stack([keys % width, counts]).astype("<u4").tobytes()
        ends = (8 * np.searchsorted(keys, np.arange(len(texts) + 1) * width)).tolist()
        return {"length": lengths, "terms": [pairs[a:b] for a, b in zip(ends, ends[1:])]}

    return scan_texts(docs, {"length": "long", "terms": "binary"}, count)


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and count of every pair in the batch's ``terms``."""
    sizes = np.asarray(pc.binary_length(batch["terms"]), dtype="int64") // 8
    flat = np.frombuffer(b"".join(batch["terms"].to_pylist()), "<u4").astype("int64").reshape(-1, 2)
    return np.repeat(np.arange(batch.num_rows), sizes), flat[:, 0], flat[:, 1]


def _statistics(counted: DataFrame, width: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms of all documents, and how many documents hold each place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 2, "int64")
        for batch in batches:
            lengths = np.asarray(batch["length"])
            total[:2] += [np.count_nonzero(lengths), lengths.sum()]
            total[2:] += np.bincount(_pairs(batch)[1], minlength=width)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": held, "value": total[held]})

    sums = counted.select("length", "terms").mapInArrow(add, "place long, value long")
    total = np.zeros(width + 2, "int64")
    for row in sums.groupBy("place").agg(F.sum("value").alias("value")).collect():  # one per term of the items
        total[row.place] = row.value
    return int(total[0]), int(total[1]), total[2:]


def _levels(leaves: np.ndarray) -> list[np.ndarray]:
    """A hierarchy over rows in their order, from the top: each row holds the maxima of FAN rows below."""
    levels = [leaves]
    while len(levels[0]) > FAN:
        below = levels[0]
        whole = len(below) // FAN * FAN
        nodes = [below[:whole].reshape(-1, FAN, below.shape[1]).max(axis=1)]
        if whole < len(below):
            nodes.append(below[whole:].max(axis=0, keepdims=True))
        levels.insert(0, np.concatenate(nodes))
    return levels


def _below(level: np.ndarray, count: int, axis: int) -> np.ndarray:
    """Values of nodes, repeated for their ``count`` children."""
    return np.repeat(level, FAN, axis=axis).take(np.arange(count), axis=axis)


class ItemSearch:
    """The k best documents of each item among all those shown to it."""

    def __init__(self, weights: np.ndarray, k: int):
        """``weights``: per item (row) and term, the term's weight times its repeats."""
        # Items whose heaviest terms agree lie side by side.
        self.order = np.argsort(weights.argmax(axis=1), kind="stable")
        self.levels = _levels(weights[self.order])
        groups = [self.levels[-1][i : i + FAN] for i in range(0, len(weights), FAN)]
        terms = [np.flatnonzero(group.any(axis=0)) for group in groups]
        self.groups = [(held, group[:, held].T) for held, group in zip(terms, groups)]
        self.k = k
        self.weakest = np.zeros(len(weights), weights.dtype)
        self.best = np.zeros((3, 0), "int64")  # item, score, document

    def _limits(self) -> list[np.ndarray]:
        """Per level of the item hierarchy, the weakest k-th score below each node (at least 1)."""
        limits = [np.maximum(self.weakest, 1)]
        for _ in self.levels[1:]:
            limits.insert(0, np.minimum.reduceat(limits[0], np.arange(0, len(limits[0]), FAN)))
        return limits

    def show(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Rank documents with these ``keys`` and term ``values`` (a row each) among those before."""
        documents, limits = _levels(values), self._limits()
        depth = max(len(documents), len(self.levels))
        open_ = np.ones((len(documents[0]), len(self.levels[0])), bool)
        for step in range(depth):
            # The shallower hierarchy waits at its top until the other is as close to its leaves.
            left, left_before = (max(0, s - depth + len(documents)) for s in (step, step - 1))
            right, right_before = (max(0, s - depth + len(self.levels)) for s in (step, step - 1))
            if step and left != left_before:
                open_ = _below(open_, len(documents[left]), 0)
            if step and right != right_before:
                open_ = _below(open_, len(self.levels[right]), 1)
            if step == depth - 1:
                break
            rows, columns = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
            bounds = documents[left][rows] @ self.levels[right][columns].T
            open_[np.ix_(rows, columns)] &= bounds >= limits[right][columns]
            if not open_.any():
                return
        found = [self.best]
        for first, (terms, weights) in zip(range(0, open_.shape[1], FAN), self.groups):
            rows = np.flatnonzero(open_[:, first : first + FAN].any(axis=1))
            if len(rows):
                scores = values[np.ix_(rows, terms)] @ weights
                row, item = np.nonzero(scores >= limits[-1][first : first + FAN])
                found.append(np.stack([first + item, scores[row, item].astype("int64"), keys[rows[row]]]))
        self._keep(np.concatenate(found, axis=1))

    def _keep(self, found: np.ndarray) -> None:
        item, score, key = found
        found = found[:, np.lexsort([key, -score, item])]
        starts = np.searchsorted(found[0], np.arange(len(self.weakest) + 1))
        rank = np.arange(found.shape[1]) - starts[found[0]]
        self.best = found[:, rank < self.k]
        full = np.flatnonzero(np.diff(starts) >= self.k)
        self.weakest[full] = found[1, starts[full] + self.k - 1]


def _search_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """The k best documents of each of these items."""
    counts = [Counter(t for t in terms_of(item.text) if t) for item in items]
    places = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    counted = stage(_term_counts(docs.filter(F.col("doc_id").isNotNull()), places), "term-counts")
    total, length, holding = _statistics(counted, len(places))
    exact = "float64" if max(c.total() for c in counts) <= DOUBLE_TERMS else "int64"
    weight = [math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()]
    repeats = [{places[t]: n for t, n in c.items()} for c in counts]
    common = np.argsort(-holding, kind="stable")[:SORTING_TERMS]
    width, rows = len(places), max(FAN, CELLS // max(len(places), 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(repeats), width), exact)
        for i, held in enumerate(repeats):
            weights[i, list(held)] = [weight[place] * n for place, n in held.items()]
        best = ItemSearch(weights, k)
        bit = np.zeros(width)
        bit[common] = 2.0 ** np.arange(len(common))[::-1]
        for batch in batches:
            row, place, count = _pairs(batch)
            longer = 75 + 25 * np.asarray(batch["length"]) * total // max(length, 1)
            value = 1_000_000_000 * count // (1000 * count + 12 * longer[row])
            keys = np.asarray(batch["doc_id"])
            # Documents with the same common terms share nodes.
            alike = np.argsort(np.bincount(row, bit[place], batch.num_rows), kind="stable")
            position = np.empty_like(alike)
            position[alike] = np.arange(len(alike))
            row, keys = position[row], keys[alike]
            for first in range(0, len(keys), rows):
                inside = (row >= first) & (row < first + rows)
                matrix = np.zeros((min(rows, len(keys) - first), width), exact)
                matrix[row[inside] - first, place[inside]] = value[inside]
                best.show(keys[first : first + rows], matrix)
        item, score, key = best.best
        yield pa.RecordBatch.from_pydict({"place": best.order[item], "score": score, "doc_id": key})

    if not places:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    held = counted.filter(F.length("terms") > 0).select(F.col("doc_id").cast("long"), "length", "terms")
    found = held.mapInArrow(search, "place long, score long, doc_id long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    ids = docs.sparkSession.createDataFrame([(i, item.item_id) for i, item in enumerate(items)], "place long, item_id long")
    return ranked.join(F.broadcast(ids), "place").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for every item: item_id, rank (from 1), doc_id, score.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Only scores above 0 count; equal scores rank by ascending doc_id.  Null and
    empty texts have no terms, and documents without id are left out.  Repeated
    documents rank side by side; repeated items count once, and items that share
    an id but not the text are ranked each on its own.  Without documents or items
    the result is empty.

    Items come in blocks of bounded size, each with one pass over all documents.
    """
    blocks, block, size = [], [], 0
    for item in items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        terms = len(terms_of(item.text))
        if block and size + terms > BLOCK_TERMS:
            blocks.append(stage(_search_block(docs, block, k), "ranked-documents"))
            block, size = [], 0
        block.append(item)
        size += terms
    if block:
        blocks.append(_search_block(docs, block, k))
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for found in blocks:
        result = result.unionByName(found)
    return result
