"""Words of many texts at once, as numbers.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Texts are taken in slices of bounded size, so
that a task's memory does not grow with the length of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: The same words as a regular expression for Spark's own functions.
WORD = r"[^\x20\x09-\x0D]+"

#: Characters (bytes) of text handled at once within a task.
SLICE_BYTES = 1_000_000

#: Bytes that Spark hands to a Python worker at once; it holds each batch several times over while filling it.
BATCH_BYTES = 4 << 20


class Words(NamedTuple):
    """``distinct[codes[offsets[i]:offsets[i + 1]]]`` are the words of text i, in order.

    In lower case, words may stand in ``distinct`` more than once.
    """

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray


#: Types of the columns that a scan over texts may add.
_ARROW = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


Kept = TypeVar("Kept")

#: What this Python worker has learned for one purpose, such as words with their token ids.
_KEPT: dict[Hashable, object] = {}


def kept(purpose: Hashable, make: Callable[[], Kept]) -> Kept:
    """What this Python worker keeps for ``purpose``, made when first asked for.

    Workers outlive their jobs, so whatever was kept for another purpose goes first.
    """
    if purpose not in _KEPT:
        _KEPT.clear()
        _KEPT[purpose] = make()
    return _KEPT[purpose]


def forget() -> None:
    """Free what earlier jobs left in this Python worker."""
    _KEPT.clear()


def limit_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after telling its session to pass rows to Python in batches of BATCH_BYTES (a row at least)."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with at most about ``size`` bytes of text each (a row at least)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype="int64")
    part = np.cumsum(sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def scan_texts(
    docs: DataFrame,
    added: dict[str, str],
    compute: Callable[[pa.Array], dict[str, list]],
    keep: Sequence[str] = ("doc_id",),
    size: int = SLICE_BYTES,
) -> DataFrame:
    """The ``keep`` columns of ``docs`` as they are, and what ``compute`` makes of each whole ``text``.

    ``added`` names the new columns with their types.  ``compute`` gets some
    texts at a time, about ``size`` bytes, and returns a value per text for each of those columns.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=size):
                made = compute(part["text"])
                columns = [part[name] for name in keep]
                columns += [pa.array(made[name], type=_ARROW[kind], from_pandas=True) for name, kind in added.items()]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *added])

    kinds = {name: docs.schema[name].dataType.simpleString() for name in keep} | added
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    return limit_batches(docs).select(*keep, "text").mapInArrow(scan, schema)


def word_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of the texts (null: none), and the codes and offsets that :class:`Words` describes."""
    column = texts.cast(pa.large_string()).fill_null("")
    lists = pc.ascii_split_whitespace(column)
    flat = lists.flatten()
    bounds = np.asarray(lists.offsets, dtype="int64") - lists.offsets[0].as_py()
    full = np.asarray(pc.greater(pc.binary_length(flat), 0))
    encoded = flat.filter(pa.array(full)).dictionary_encode()
    before = np.concatenate([[0], np.cumsum(full)])
    return encoded.dictionary, np.asarray(encoded.indices, dtype="int64"), before[bounds]


def strings(column: pa.Array) -> list[str]:
    """The values of a column without nulls, several times faster than by to_pylist."""
    return column.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text (null: none), optionally with A-Z in lower case."""
    distinct, codes, offsets = word_codes(texts)
    return Words(strings(pc.ascii_lower(distinct) if lower else distinct), codes, offsets)
