"""SentencePiece ids of whole texts, and texts from ids, by vectorised merge rounds.

The distinct words of many texts lie side by side in one flat array of symbols,
at first their characters.  Every round finds the best pair of each word, merges
it wherever no other pair would come first, from the left, and closes the gaps, until
no word holds a pair that is a piece.  The number of rounds follows the longest
word, not the number of words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderstar.llm.text_spans import sha256
from orderstar.llm.words import scan_texts

SPACE = "▁"
_CHARACTERS = 0x110000
_NO_PAIR = np.iinfo("int32").max
_KEPT_WORDS = 400_000
_PROBE = " ﬁ  x\t"


class _Table:
    """Numbers looked up by pairs of symbols."""

    def __init__(self, pairs: dict[tuple[int, int], int], width: int):
        self.width = width
        keys = np.array([a * width + b for a, b in pairs] + [np.iinfo("int64").max], "int64")
        order = np.argsort(keys)
        self.keys, self.values = keys[order], np.array([*pairs.values(), -1], "int64")[order]

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of each pair, -1 where it has none."""
        wanted = left * self.width + right
        place = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[place] == wanted, self.values[place], -1)


class PieceCoder:
    """Encodes and decodes with a SentencePiece BPE model with byte fallback.

    The model must keep texts as they are (no normalisation but the space that
    it puts in front), as models for text generation do.  A symbol is the id of a
    piece or, for a character without a piece, the number of pieces plus its code
    point; such characters end as the ids of their UTF-8 bytes.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        if model.decode(model.encode(_PROBE)) != _PROBE:
            raise ValueError("the model changes texts before it encodes them")
        self.size = model.get_piece_size()
        names = model.id_to_piece(list(range(self.size)))
        marks = [i for i in range(self.size) if model.is_control(i) or model.is_unknown(i)]
        raw = {int(names[i][3:5], 16): i for i in range(self.size) if model.is_byte(i)}
        reserved = {*marks, *raw.values()}
        known = {name: i for i, name in enumerate(names) if i not in reserved}
        self.byte_ids = np.array([raw[b] for b in range(256)], "int64")

        texts = [name.replace(SPACE, " ").encode() for name in names]
        for i in marks:
            texts[i] = b"" if model.is_control(i) else " ⁇ ".encode()
        for b, i in raw.items():
            texts[i] = bytes([b])
        self.texts = np.array(texts, "object")
        self.written = np.array([str(i) for i in range(self.size)], "object")

        # Equal scores share a rank; the smaller rank merges first.
        scores = np.array(model.get_score(list(range(self.size))))
        self.ranks = np.unique(-scores, return_inverse=True)[1].astype("int64")

        def symbol(text: str) -> int | None:
            return known.get(text, self.size + ord(text) if len(text) == 1 else None)

        self.symbols = np.arange(self.size, self.size + _CHARACTERS)
        pairs, neighbours, careful = {}, {}, set()
        for name, i in known.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
            for cut in range(1, len(name)):
                neighbours[ord(name[cut - 1]), ord(name[cut])] = 1
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = i
                    # Pieces that may merge on at once need a look before they merge in several places at a time.
                    careful |= {self.ranks[s] for s in (left, right) if s < self.size and self.ranks[i] <= self.ranks[s]}
        self.pairs = _Table(pairs, self.size + _CHARACTERS)
        self.neighbours = _Table(neighbours, _CHARACTERS)
        self.several = np.ones(int(self.ranks.max()) + 1, bool)
        self.several[[int(r) for r in careful]] = False

        # Where pieces of spaces merge last and from the left, a long run begins with whole longest ones.
        runs = {len(name): scores[i] for name, i in known.items() if not name.strip(SPACE)}
        longest = max(runs, default=0)

        def run(length: int) -> list[int]:
            return self.merge([SPACE * length])[0].tolist()

        steady = set(runs.values()) == {scores.min()} and longest > 1
        steady = steady and all(run(n + longest) == run(longest) + run(n) for n in range(1, 2 * longest))
        self.cut = re.compile(rf" {{{longest}}}(?= )| +[^ ]*" if steady else " +[^ ]*").findall
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = defaultdict(count().__next__)
        self.pool, self.starts = np.zeros(0, "int64"), np.zeros(1, "int64")

    def _pairs_at(self, symbols: np.ndarray, parts: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The piece that each symbol of ``at`` forms with the next one of its part, or -1."""
        after = np.minimum(at + 1, len(symbols) - 1)
        found = self.pairs.find(symbols[at], symbols[after])
        return np.where((after > at) & (parts[after] == parts[at]), found, -1)

    def _before_others(self, symbols: np.ndarray, parts: np.ndarray, pieces: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of the merges ``at``, those of each part up to the first that makes way for an equal or better one."""
        merged = np.full(len(symbols), -1)
        merged[at] = pieces[at]
        urgent = np.zeros(len(at), bool)
        for step, state in ((2, symbols), (-1, symbols), (-2, merged)):
            beside = np.clip(at + step, 0, len(symbols) - 1)
            pair = (pieces[at], state[beside]) if step > 0 else (state[beside], pieces[at])
            new = self.pairs.find(*pair)
            real = (beside == at + step) & (parts[beside] == parts[at]) & (state[beside] >= 0) & (new >= 0)
            urgent |= real & (self.ranks[new] <= self.ranks[pieces[at]])
        earlier = np.cumsum(urgent) - urgent
        starts = np.concatenate([[True], parts[at[1:]] != parts[at[:-1]]])
        return at[earlier == np.maximum.accumulate(np.where(starts, earlier, 0))]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The final symbols of all words, one after the other, and the word of each."""
        characters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype("int64")
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # No piece spans two characters that stand in no piece together: parts between them merge apart.
        apart = (word[1:] != word[:-1]) | (self.neighbours.find(characters[:-1], characters[1:]) < 0)
        part = np.concatenate([[0], np.cumsum(apart)]) if len(word) else word
        symbols, place = self.symbols[characters], np.arange(len(characters))
        pieces = self._pairs_at(symbols, part, place)
        done = []
        while len(symbols):
            ranks = np.where(pieces < 0, _NO_PAIR, self.ranks[pieces])
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            best = np.minimum.reduceat(ranks, first)
            best = np.repeat(best, np.diff(np.append(first, len(part))))
            open_ = best < _NO_PAIR
            if not open_.all():
                done.append((place[~open_], symbols[~open_]))
                symbols, part, place, pieces = symbols[open_], part[open_], place[open_], pieces[open_]
                ranks, best = ranks[open_], best[open_]
                if not len(symbols):
                    break
            # Pairs that overlap exclude each other: of neighbours in a row, every second one merges.
            found = np.flatnonzero(ranks == best)
            leads = np.concatenate([[True], part[found[1:]] != part[found[:-1]]])
            fresh = leads | np.concatenate([[True], np.diff(found) > 1])
            turn = np.arange(len(found))
            turn -= np.maximum.accumulate(np.where(fresh, turn, 0))
            at = found[turn % 2 == 0]
            if not self.several[best[at]].all():
                at = self._before_others(symbols, part, pieces, at)
            symbols[at] = pieces[at]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            changed = (np.cumsum(stays) - 1)[at]
            symbols, part, place, pieces = symbols[stays], part[stays], place[stays], pieces[stays]
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            pieces[changed] = self._pairs_at(symbols, part, changed)
        if not done:
            return symbols, word
        place, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return symbols[order], word[place[order]]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words to those kept."""
        symbols, word = self.merge([w.replace(" ", SPACE) for w in words])
        bare = symbols >= self.size
        spelled = [chr(c).encode() for c in (symbols[bare] - self.size).tolist()]
        sizes = np.ones(len(symbols), "int64")
        sizes[bare] = [len(s) for s in spelled]
        ids = np.repeat(symbols, sizes)
        ids[np.repeat(bare, sizes)] = self.byte_ids[np.frombuffer(b"".join(spelled), "uint8")]
        lengths = np.bincount(np.repeat(word, sizes), minlength=len(words))
        self.pool = np.concatenate([self.pool, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.codes) > _KEPT_WORDS:
            self._forget()
        before = len(self.codes)
        codes = []
        for text in texts:
            words = self.cut(" " + text.replace(SPACE, " ")) if text else []
            codes.append(np.fromiter(map(self.codes.__getitem__, words), "int64", len(words)))
        if len(self.codes) > before:
            self._learn(list(islice(self.codes, before, None)))
        return [self._gather(c) for c in codes]

    def _gather(self, codes: np.ndarray) -> np.ndarray:
        starts = self.starts[codes]
        sizes = self.starts[codes + 1] - starts
        ends = np.cumsum(sizes)
        return self.pool[np.arange(int(sizes.sum())) + np.repeat(starts - ends + sizes, sizes)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell; bytes that form no character give U+FFFD."""
        text = b"".join(self.texts[ids].tolist()).decode("utf-8", "replace")
        return text[1:] if len(ids) and self.texts[ids[0]][:1] == b" " else text


@lru_cache(maxsize=1)
def coder(model_file: str) -> PieceCoder:
    """The coder of a model file; loaded once per Python worker."""
    return PieceCoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids array<long>): the piece ids of each whole text (null: none)."""

    def encode(texts: pa.Array) -> dict[str, list]:
        return {"ids": coder(model_file).encode(texts.fill_null("").to_pylist())}

    return scan_texts(docs, {"ids": "array<long>"}, encode)


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text), decode its ids, and give digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by commas)
    and decoded_sha256 (of the decoded text).  A null or empty text has no ids
    and decodes to an empty text.  Repeated rows give repeated rows.
    """

    def digests(texts: pa.Array) -> dict[str, list]:
        pieces = coder(model_file)
        made = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for ids in pieces.encode(texts.fill_null("").to_pylist()):
            made["n_tokens"].append(len(ids))
            made["ids_sha256"].append(sha256(",".join(pieces.written[ids].tolist())))
            made["decoded_sha256"].append(sha256(pieces.decode(ids)))
        return made

    return scan_texts(docs, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, digests)
