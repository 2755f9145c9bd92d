"""Best-fit packing into sequences of several permitted lengths.

Pieces of text are packed by length, longest first, each into the open bin
that it fills best.  Where none has room, a bin opens at the permitted length
with the least cost per token that the remaining pieces can fill; at the end
every bin shrinks to the shortest permitted length that holds its contents.

Pieces are dealt evenly over groups of bounded size by a hash of their number,
whatever their document, and each group is packed on its own.  Only lengths
travel to the packing; the ids of a piece are joined to its place afterwards.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.token_files import encode_documents, encoder
from orderstar.llm.words import BATCH_BYTES, scan_texts
from orderstar.session import stage

#: Pieces packed together by one task.
GROUP_ROWS = 50_000

#: Bytes of an id in ``ids``.
ID_BYTES = 4

#: Tokens' worth of fixed work for each sequence, whatever its length.
OVERHEAD = 64


def pack(lengths: np.ndarray, capacities: Sequence[int], overhead: int = OVERHEAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number, offset in the bin and final bin capacity for each length (none above the largest capacity)."""
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    used: list[int] = []
    room: list[int] = []  # distinct free lengths of the open bins, ascending
    open_bins: dict[int, list[int]] = {}  # free length -> bins
    left = int(lengths.sum())
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        at = bisect_left(room, length)
        if at < len(room):
            free = room[at]
            chosen = open_bins[free].pop()
            if not open_bins[free]:
                del open_bins[free], room[at]
        else:
            fitting = [c for c in capacities if c >= length]
            free = min(fitting, key=lambda c: ((c + overhead) / min(c, left), c))
            chosen = len(used)
            used.append(0)
        bins[i], offsets[i] = chosen, used[chosen]
        used[chosen] += length
        left -= length
        if free > length:
            if free - length not in open_bins:
                insort(room, free - length)
            open_bins.setdefault(free - length, []).append(chosen)
    sizes = np.asarray(capacities)[np.searchsorted(capacities, used)] if used else np.zeros(0, "int64")
    return bins, offsets, sizes[bins]


def token_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, length): tokens of each text with one more that ends it (null texts: that one alone)."""

    def count(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"length": encoder(tokenizer_file).count(texts) + 1}

    return scan_texts(docs, {"length": "long"}, count, size=BATCH_BYTES)


def pack_documents(lengths: DataFrame, capacities: Sequence[int], group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pack (doc_id, length), one row per document, into sequences.

    Documents longer than the largest capacity are cut into pieces of that
    length and a rest.  Returns one row per piece: doc_id, piece (from 0),
    start (in the document), length, sequence (an id), capacity (of the
    sequence) and offset (in it).  Rows with null or no length take no room
    and are left out; repeated rows are packed each.
    """
    largest = max(capacities)
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(largest).cast("long"))
    pieces = (
        lengths.filter("length > 0")
        .select("doc_id", F.col("length").cast("long").alias("length"))
        .select("doc_id", F.col("length").alias("whole"), F.posexplode(starts).alias("piece", "start"))
        .select("doc_id", "piece", "start", F.least(F.col("whole") - F.col("start"), F.lit(largest)).alias("length"))
    )
    numbered = stage(pieces.withColumn("number", F.monotonically_increasing_id()), "pack-pieces")
    groups = max(1, -(-numbered.count() // group_rows))
    grouped = numbered.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups)))

    def pack_group(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("number", ignore_index=True)
        bins, offsets, sizes = pack(frame["length"].to_numpy(), capacities)
        names = frame["group"].astype(str) + "-" + pd.Series(bins).astype(str)
        return frame.assign(sequence=names, capacity=sizes, offset=offsets)[
            ["doc_id", "piece", "start", "length", "sequence", "capacity", "offset"]
        ]

    kind = dict(pieces.dtypes)["doc_id"]
    return grouped.groupBy("group").applyInPandas(
        pack_group,
        f"doc_id {kind}, piece int, start long, length long, sequence string, capacity long, offset long",
    )


def pack_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, capacities: Sequence[int]) -> DataFrame:
    """Pack (doc_id, text) into sequences and return each piece with its token ids.

    Columns as from :func:`pack_documents`, and ``ids``: the piece's ids as
    little-endian 32-bit numbers.  The pieces of a sequence, in order of
    offset, are its content.  Repeated rows are packed each.
    """
    largest = max(capacities)
    width = largest * ID_BYTES
    starts = F.sequence(F.lit(1), F.length("ids"), F.lit(width))
    cut = F.transform(starts, lambda at: F.substring("ids", at, F.lit(width)))
    pieces = encode_documents(docs, tokenizer_file, end_id).select("doc_id", F.posexplode(cut).alias("piece", "ids"))
    pieces = stage(pieces.withColumn("row", F.monotonically_increasing_id()), "pack-ids")
    lengths = pieces.select(F.col("row").alias("doc_id"), (F.length("ids") / ID_BYTES).cast("long").alias("length"))
    places = pack_documents(lengths, capacities).select(F.col("doc_id").alias("row"), "length", "sequence", "capacity", "offset")
    start = (F.col("piece").cast("long") * largest).alias("start")
    return pieces.join(places, "row").select("doc_id", "piece", start, "length", "sequence", "capacity", "offset", "ids")
