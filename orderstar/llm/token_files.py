"""Token files: the ids of a corpus in a compact binary form.

Ids are ranked by how often they occur in the whole corpus, and ranks are
written in whole bytes, 1 to 4, as few as each needs; frequent tokens take one.
How many bytes a rank takes is kept apart, as two bits, four to a control byte.
A decoder therefore looks up the layout of four ranks at once, with no branch
for any of them.

A token file is a folder of two Parquet tables.  ``blocks`` holds documents in
ascending order of key: ``part`` (place in the order), ``first`` (ids before the
block in its part), ``keys``, ``lengths`` (ids per document), ``control`` and
``data``.  ``ranks`` lists the id of every rank.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from operator import attrgetter
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.words import BATCH_BYTES, kept, scan_texts, strings, word_codes
from orderstar.session import new_run_dir

#: Ids per block, about; a longer document has a block of its own.
BLOCK_IDS = 1 << 20

#: Byte lengths of the four ranks that a control byte describes, by its value.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

_CACHE_WORDS = 600_000

#: Lower-case letters whose words need no normalizing.
LETTERS = "".join(chr(c) for c in [*range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100)])
_IS_PLAIN = re.compile(f"[{LETTERS}]+").fullmatch

_ID = attrgetter("id")

#: Words encoded as one text.
_LINE_WORDS = 1000


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of ranks below 2**32."""
    wide = ranks.astype("<u4")
    sizes = 1 + (wide > 0xFF) + (wide > 0xFFFF).astype("int8") + (wide > 0xFFFFFF)
    codes = np.zeros(-(-len(wide) // 4) * 4, "uint8")
    codes[: len(wide)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], "uint8")).sum(axis=1, dtype="uint8")
    held = np.arange(4) < sizes[:, None]
    return control.tobytes(), wide.view("uint8").reshape(-1, 4)[held].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that :func:`pack_ranks` wrote."""
    sizes = LENGTHS[np.frombuffer(control, "uint8")].reshape(-1)[:count]
    wide = np.zeros((count, 4), "uint8")
    wide[np.arange(4) < sizes[:, None]] = np.frombuffer(data, "uint8")
    return wide.view("<u4").reshape(-1)


def _byte_forms(tokenizer) -> dict[int, str] | None:
    """How the model of ``tokenizer`` sees each of LETTERS, if words of them reach it in lower case, whole and byte by byte; else None."""
    from tokenizers.pre_tokenizers import ByteLevel

    level = ByteLevel(add_prefix_space=False, use_regex=False)
    forms = {ord(letter): level.pre_tokenize_str(letter)[0][0] for letter in LETTERS}
    words, capitals = f"{LETTERS} {LETTERS[::-1]}", LETTERS.upper()
    if not tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return None
    lowered = tokenizer.normalizer.normalize_str(f"{words} {capitals}") == f"{words} {capitals.lower()}"
    alike = [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(words)] == words.translate(forms).split(" ")
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return forms if lowered and alike and not any(token.replace(" ", "").isalpha() for token in added) else None


class WordEncoder:
    """Encodes texts word by word with a tokenizer whose tokens never span white space.

    A word is taken as its stem and the punctuation behind its last letter or
    digit, which the tokenizer encodes apart.  These parts repeat, so each
    distinct one is encoded once and kept, up to a bound.  Stems of LETTERS go in
    lower case straight to the tokenizer's model, as normalizing and splitting
    would leave them as they are.  Other stems of letters only are encoded many at
    a time, as one text: each of them ends with its only token that can end a word.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {"": b""}  # ids as 32-bit numbers
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = "".join(set(string.punctuation) - set("".join(special)))
        tail = f"[{re.escape(self.marks)}]*" if self.marks else ""
        self.simple = f"^(?P<stem>[{LETTERS}{LETTERS.upper()}]+)(?P<tail>{tail})$"
        self.forms = _byte_forms(self.tokenizer)
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _whole(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _plain(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, of LETTERS only."""
        tokenize, forms = self.tokenizer.model.tokenize, self.forms
        for word in words:
            yield array("I", map(_ID, tokenize(word if word.isascii() else word.translate(forms)))).tobytes()

    def _letters(self, words: list[str], tokenizer) -> Iterator[bytes]:
        """The ids of each word, of letters only."""
        for low in range(0, len(words), _LINE_WORDS):
            line = words[low : low + _LINE_WORDS]
            ids = np.array(tokenizer.encode_batch_fast([" ".join(line)], add_special_tokens=False)[0].ids, "uint32")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) == len(line):
                data = ids.tobytes()
                yield from [data[a:b] for a, b in zip([0, *ends], ends)]
            else:  # a letter that is more than one in lower case, or a tokenizer that does not mark the ends of words
                yield from self._whole(line)

    def _stem(self, word: str) -> str:
        """``word`` without the punctuation behind its last letter or digit."""
        stem = word.rstrip(self.marks)
        last = stem[-1:]
        # A dotted capital I, for one, ends with a mark once normalized, which stays with what follows.
        return stem if (last.isalnum() if last.isascii() else normalize("NFC", last.lower())[-1:].isalnum()) else word

    def _parts(self, words: pa.Array) -> tuple[list[str], np.ndarray]:
        """The distinct parts of all words, and a row per word with the places of its stem and its punctuation there."""
        found = pc.extract_regex(words, pattern=self.simple)
        simple = found.is_valid()
        stems, tails = (pc.struct_field(found, [i]).filter(simple) for i in (0, 1))
        others = strings(words.filter(pc.invert(simple)))
        cut = [self._stem(word) for word in others]
        rest = [word[len(stem) :] for word, stem in zip(others, cut)]
        if self.forms:
            stems = pc.utf8_lower(stems)
            cut = [lower if _IS_PLAIN(lower := stem.lower()) else stem for stem in cut]
        parts = pa.concat_arrays([stems, pa.array(cut, words.type), tails, pa.array(rest, words.type)]).dictionary_encode()
        places = np.empty((len(words), 2), "int64")
        order = np.argsort(~np.asarray(simple), kind="stable")
        places[order] = np.asarray(parts.indices).reshape(2, -1).T
        return strings(parts.dictionary), places

    def ids(self, parts: list[str]) -> list[bytes]:
        """The ids of each part of a word, as 32-bit numbers; the parts are distinct."""
        if len(self.known) > _CACHE_WORDS:
            self.known = {"": b""} | {part: self.known[part] for part in parts if part in self.known}
        known = self.known
        found = [*map(known.get, parts)]
        plain, letters, other = [], [], []
        for part, ids in zip(parts, found):
            if ids is None:
                (plain if self.forms and _IS_PLAIN(part) else letters if part.isalpha() else other).append(part)
        known.update(zip(plain, self._plain(plain)))
        known.update(zip(letters, self._letters(letters, self.tokenizer)))
        known.update(zip(other, self._whole(other)))
        return [known[part] if ids is None else ids for part, ids in zip(parts, found)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        words, codes, offsets = word_codes(texts)
        parts, places = self._parts(words)
        sizes = np.array([*map(len, self.ids(parts))], "int64") // 4
        return np.diff(np.concatenate([[0], np.cumsum(sizes[places].sum(axis=1)[codes])])[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after the other, and where each text's begin and end."""
        words, codes, offsets = word_codes(texts)
        parts, places = self._parts(words)
        each = self.ids(parts)
        sizes = np.array([*map(len, each)], "int64") // 4
        starts = np.cumsum(sizes) - sizes
        pool = np.frombuffer(b"".join(each), "uint32")
        used = places[codes].reshape(-1)
        counts = sizes[used]
        ends = np.concatenate([[0], np.cumsum(counts)])
        taken = np.arange(ends[-1]) + np.repeat(starts[used] - ends[:-1], counts)
        return pool[taken], ends[2 * offsets]


def encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer file; loaded once per Python worker and job."""
    return kept(("tokenizer", tokenizer_file), lambda: WordEncoder(tokenizer_file))


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int, kind: str = "<u4") -> DataFrame:
    """(doc_id, ids): the ids of each whole text (null: empty) and the end id, as numbers of numpy type ``kind``."""
    end = np.array([end_id], kind).tobytes()

    def encode(texts: pa.Array) -> dict[str, list]:
        ids, bounds = encoder(tokenizer_file).encode(texts)
        data, bounds = ids.astype(kind).tobytes(), (bounds * np.dtype(kind).itemsize).tolist()
        return {"ids": [data[a:b] + end for a, b in zip(bounds, bounds[1:])]}

    return scan_texts(docs, {"ids": "binary"}, encode, size=BATCH_BYTES)


def _rank_ids(encoded: DataFrame, kind: str) -> DataFrame:
    """(rank, id): every id that occurs, the most frequent first, then the smaller."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, "int64")
        for batch in batches:
            new = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind))
            if len(new) > len(total):
                new, total = total, new
            total[: len(new)] += new
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": ids, "n": total[ids]})

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per vocabulary entry, whatever the size of the corpus.
    return counts.select((F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"), "id")


def write_token_file(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode ``docs`` (doc_id, text) and write a token file to the new folder ``path``.

    Every document ends with ``end_id``.  Documents without key come first;
    repeated keys follow each other.
    """
    spark = docs.sparkSession
    kind = "<u2" if max(end_id + 1, encoder(tokenizer_file).tokenizer.get_vocab_size()) <= 1 << 16 else "<u4"
    width = np.dtype(kind).itemsize
    encode_documents(docs, tokenizer_file, end_id, kind).write.option("compression", "zstd").parquet(f"{path}/encoded")
    encoded = spark.read.parquet(f"{path}/encoded")
    _rank_ids(encoded, kind).coalesce(1).write.parquet(f"{path}/ranks")
    ids = np.array([row.id for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "int64")
    rank_of = np.zeros(int(ids.max()) + 1 if len(ids) else 1, "uint32")  # as large as the vocabulary
    rank_of[ids] = np.arange(len(ids))

    def block(first: int, keys: list, held: list[bytes]) -> pa.RecordBatch:
        control, data = pack_ranks(rank_of[np.frombuffer(b"".join(held), kind)])
        row = {"part": TaskContext.get().partitionId(), "first": first, "keys": keys}
        row |= {"lengths": [len(h) // width for h in held], "control": control, "data": data}
        return pa.RecordBatch.from_pylist([row], schema=layout)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size, keys, held = 0, 0, [], []
        for batch in batches:
            for key, data in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                data = data.as_py()
                if held and size + len(data) > width * BLOCK_IDS:
                    yield block(first, keys, held)
                    first, size, keys, held = first + size // width, 0, [], []
                keys.append(key)
                held.append(data)
                size += len(data)
        if held:
            yield block(first, keys, held)

    layout = pa.schema(
        [("part", pa.int32()), ("first", pa.int64()), ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
        + [("control", pa.binary()), ("data", pa.binary())]
    )
    ordered = encoded.select(F.col("doc_id").cast("long"), "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kinds = "part int, first long, keys array<long>, lengths array<long>, control binary, data binary"
    ordered.mapInArrow(write, kinds).write.option("compression", "zstd").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a token file; ``start`` counts the ids of all documents before."""
    ids = np.array([row.id for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    blocks = spark.read.parquet(f"{path}/blocks")

    # Where each part starts: one row per written partition.
    count = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    parts = blocks.groupBy("part").agg(F.sum(count).alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, keys, lengths, control, data = (batch[c][row].as_py() for c in ("start", "keys", "lengths", "control", "data"))
                ends = np.cumsum(lengths)
                raw = ids[unpack_ranks(control, data, int(ends[-1]))].tobytes()
                first = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, pa.int64()),
                        pa.array(start + first),
                        pa.array(lengths, pa.int64()),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip(first.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("first"))
    placed = placed.select("start", "keys", "lengths", "control", "data")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def encode_corpus(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` as a token file under the session's shared folder and list what it holds.

    Columns: doc_id, start, n_tokens and ids_crc32, all from the file as read back.
    """
    path = new_run_dir(docs.sparkSession, "token-file")
    write_token_file(docs, tokenizer_file, end_id, path)
    return read_token_file(docs.sparkSession, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
