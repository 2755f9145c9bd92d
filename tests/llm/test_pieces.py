"""SentencePiece ids and decoded texts against the library's own."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from orderstar.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

#: Deliberately odd texts, made up for the test.
ODD = [
    "", " ", "  a   b ", "\t\n x\r\n", "▁", "▁▁a ▁b", "<s> </s> <unk> <0x41>", "🙂🙂 👩‍👩‍👧", "İstanbul km² ½ ΟΔΟΣ", "\x00", "�",
    "a" * 5000, "ab" * 3000, "load" * 900 + "oad" * 900, "=" * 999, "!" * 31 + "?" * 9,
    *[" " * n + end for n in (14, 15, 16, 17, 18, 31, 33, 500) for end in ("", "the", "梦", "\x00")],
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_ids_equal_the_library(library):
    chance = random.Random(5)
    parts = [" ", "  ", "▁", "a", "t", "h", "er", "in", "x", "==", "-", ".", "\n", "é", "梦", "🙂", "0", "the", "/", "_", "ñe"]
    texts = ODD + ["".join(chance.choices(parts, k=chance.randint(1, 60))) for _ in range(3000)]
    coder = pieces.PieceCoder(MODEL)
    ids = coder.encode(texts)
    assert [x.tolist() for x in ids] == library.encode(texts)
    assert [coder.decode(x) for x in ids] == [library.decode(x.tolist()) for x in ids]


def test_forgetting_words_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(pieces, "_KEPT_WORDS", 3)
    coder = pieces.PieceCoder(MODEL)
    for text in ("one two three four five", "five four", "six one"):
        assert coder.encode([text])[0].tolist() == library.encode(text)


def test_round_trip_of_a_table(spark, library):
    rows = [(i, text, "s") for i, text in enumerate(ODD)] + [(3, ODD[3], "s"), (99, None, None), (None, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in pieces.round_trip(table, MODEL).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    ids = {(key, tuple(library.encode(text or ""))) for key, text, _ in rows}
    assert found == {(key, len(x), digest(",".join(map(str, x))), digest(library.decode(list(x)))) for key, x in ids}
    assert pieces.round_trip(table, MODEL).count() == len(rows)
    assert pieces.encode_pieces(table.limit(0), MODEL).count() == 0
