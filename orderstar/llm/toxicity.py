"""Toxicity of texts by a subsequence string kernel.

Insults are recognised by their letters in order, gaps allowed: the kernel of
two words sums over all runs of three letters that both hold as subsequences,
weighing each less the wider it is spread.  Inserted characters ("id-i.ot") and
new endings therefore cost little.  Letters that stand alone are joined first.

Labels say which texts are toxic, not which words.  Training starts from the
words that toxic texts share and others lack, fits a support vector machine on
the kernel with a bounded number of landmark words (Nyström), adds the ordinary
words that it takes for insults, and fits again.  The machine then collapses to
a weight per letter triple, so scoring a word is a table lookup.  A text's
score comes from its two worst words.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.words import kept, limit_batches, scan_texts, slices, split_words

#: Labelled texts of each class that training reads at most, chosen by a hash of their doc_id.
TRAINING_TEXTS = 2_000
#: Landmark words of the Nyström approximation.
LANDMARKS = 256
#: Insults, and ordinary words, that the machine is trained on at first.
ORDINARY = 2_000
#: How often ordinary words that look like insults are added and the machine is fitted again.
ROUNDS = 4
#: Price of an ordinary word on the wrong side; insults together weigh as much as ordinary words.
COST = 1.0
#: Margin of a word that is not there, and the least margin that counts.
LOWEST = -1.5
#: Pull of the weights of the two worst words towards 0.
PULL = 0.1
#: Letters that a subsequence may span, and how much each costs.
SPAN = 7
DECAY = 0.5
#: Characters of a word read at once; longer words are read in overlapping parts.
WIDTH = 24

#: Words whose margins a worker remembers.
KNOWN_WORDS = 300_000

CODES = 64
_SPREAD = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")


def letters(words: Iterable[str]) -> np.ndarray:
    """Words as rows of letter codes (0: none) after a mark for their beginning; punctuation counts as letters."""
    held = np.array(["^" + w[:WIDTH].ljust(SPAN, "\0") for w in words])  # as wide as the longest
    points = held.view("uint32").reshape(len(held), -1).astype("int64")
    codes = np.where((points >= 97) & (points <= 122), points - 96, np.where(points > 0, 27 + points % (CODES - 27), 0))
    return codes


def triples(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter triples (as numbers) and their weights, for rows of letter codes; weight 0 where there is none."""
    places, weights = [], []
    for last in range(2, SPAN):
        for middle in range(1, last):
            a, b, c = codes[:, :-last], codes[:, middle : middle - last], codes[:, last:]
            places.append((a * CODES + b) * CODES + c)
            weights.append(np.where(c > 0, DECAY ** (last - 2), 0.0))
    return np.concatenate(places, axis=1), np.concatenate(weights, axis=1)


def _summed(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`triples`, with equal triples of a row summed in one place and rows scaled to length 1."""
    places, weights = triples(codes)
    order = np.argsort(places, axis=1)
    places, weights = np.take_along_axis(places, order, 1), np.take_along_axis(weights, order, 1)
    new = np.ones(places.shape, bool)
    new[:, 1:] = places[:, 1:] != places[:, :-1]
    group = np.cumsum(new.reshape(-1)) - 1
    sums = np.bincount(group, weights.reshape(-1))
    weights = np.where(new, sums[group].reshape(places.shape), 0.0)
    lengths = np.sqrt((weights**2).sum(axis=1, keepdims=True))
    return places, weights / np.maximum(lengths, 1e-9)


def _kernel(places: np.ndarray, weights: np.ndarray, landmarks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Normalised kernel of each row with each landmark."""
    table, columns = np.zeros(CODES**3), []
    for at, weight in landmarks:
        np.add.at(table, at, weight)
        columns.append((table[places] * weights).sum(axis=1))
        table[at] = 0
    return np.stack(columns, axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per letter triple, and how the two worst words of a text give its score."""

    table: np.ndarray
    bias: float
    worst: tuple[float, float, float] = (0.0, 1.0, -5.0)  # weights of the worst word, the second worst, and a constant

    def words(self, words: list[str]) -> np.ndarray:
        """Margin of each word: above 0 for insults."""
        if not words:
            return np.zeros(0)
        step = WIDTH // 2
        parts = [(i, w[s : s + WIDTH]) for i, w in enumerate(words) for s in range(0, max(1, len(w) - step), step)]
        parts.sort(key=lambda part: len(part[1]))
        margins = np.full(len(words), -np.inf)
        for low in range(0, len(parts), 2_000):
            part = parts[low : low + 2_000]
            places, weights = _summed(letters(p.lower() for _, p in part))
            np.maximum.at(margins, [i for i, _ in part], (self.table[places] * weights).sum(axis=1) + self.bias)
        return margins

    def scores(self, pairs: np.ndarray) -> np.ndarray:
        """Probability of the label from the margins of each text's two worst words."""
        return 1 / (1 + np.exp(-np.clip(pairs @ self.worst[:2] + self.worst[2], -50, 50)))


def joined(text: str | None) -> str:
    """``text`` with letters that stand alone, four or more in a row, joined to a word."""
    return _SPREAD.sub(lambda m: m[0].replace(" ", ""), text or "")


class _Known:
    """Margins of words already seen by a Python worker, up to a bound."""

    def __init__(self, model: ToxicityModel):
        self.model, self.margins = model, {}

    def text_margins(self, texts: pa.Array) -> np.ndarray:
        """Margins of each text's two worst words, worst first; LOWEST where there is none."""
        words = split_words(pa.array([joined(t) for t in texts.to_pylist()], pa.large_string()), lower=True)
        if len(self.margins) > KNOWN_WORDS:
            self.margins.clear()
        new = [w for w in words.distinct if w not in self.margins]
        self.margins.update(zip(new, self.model.words(new).tolist()))
        each = np.array([self.margins[w] for w in words.distinct] or [0.0])[words.codes]
        worst = np.full((len(texts), 2), LOWEST)
        for i, (low, high) in enumerate(zip(words.offsets.tolist(), words.offsets[1:].tolist())):
            if high - low > 1:
                worst[i] = np.partition(each[low:high], (-2, -1))[:-3:-1]
            elif high > low:
                worst[i, 0] = each[low]
        return np.maximum(worst, LOWEST)

    def all_margins(self, texts: pa.Array) -> np.ndarray:
        """As :meth:`text_margins`, for any number of texts, a slice at a time."""
        parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]))
        return np.concatenate([np.zeros((0, 2)), *(self.text_margins(part["text"]) for part in parts)])


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton's method; the last column is the constant."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        active = y * (x @ w) < 1
        held, c = x[active], cost[active]
        hessian = np.eye(len(w)) + held.T @ (held * c[:, None])
        new = np.linalg.solve(hessian, held.T @ (c * y[active]))
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


class _WordSets:
    """The distinct words of each text as numbers; the words themselves stand once, in Arrow memory."""

    def __init__(self, texts: list[str]):
        lists = [pa.array(joined(t).lower().split(), pa.string()) for t in texts]
        encoded = pa.chunked_array(lists, pa.string()).combine_chunks().dictionary_encode()
        if isinstance(encoded, pa.ChunkedArray):
            encoded = encoded.combine_chunks()
        self.words: pa.Array = encoded.dictionary
        ends = np.cumsum([0, *map(len, lists)])
        codes = np.asarray(encoded.indices)
        self.sets = [np.unique(codes[low:high]) for low, high in zip(ends, ends[1:])]

    def spelled(self, codes: np.ndarray) -> list[str]:
        return self.words.take(pa.array(codes)).to_numpy(zero_copy_only=False).tolist()

    def originals(self) -> list[int]:
        """Numbers of the texts that share few words with an earlier one: copies are no evidence of their own."""
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.as_buffer()) for w in self.words), "uint64", len(self.words))
        known: dict[int, int] = {}
        kept = []
        for i, codes in enumerate(self.sets):
            sketch = np.sort(hashes[codes])[:12].tolist()
            met = Counter(known[h] for h in sketch if h in known)
            if not met or max(met.values()) * 3 < len(sketch):
                kept.append(i)
                known |= dict.fromkeys(sketch, i)
        return kept

    def most_common(self, texts: Sequence[int], wanted: np.ndarray, limit: int) -> dict[str, int]:
        """In how many of the ``texts`` the ``wanted`` words stand, the most frequent first, then the first to appear."""
        held = np.concatenate([self.sets[i] for i in texts])
        codes, first, often = np.unique(held, return_index=True, return_counts=True)
        text = np.searchsorted(np.cumsum([len(self.sets[i]) for i in texts]), first, side="right")
        codes, text, often = (x[wanted[codes]] for x in (codes, text, often))
        spelling = np.empty(len(self.words), "int64")
        spelling[np.asarray(pc.sort_indices(self.words))] = np.arange(len(self.words))
        order = np.lexsort((spelling[codes], text, -often))[:limit]
        return dict(zip(self.spelled(codes[order]), often[order].tolist()))

    def starts(self) -> np.ndarray:
        """For each word the numbers of its beginnings: itself with its end, then its first 8 to 3 letters (0: it is shorter)."""
        columns, used = [np.arange(1, len(self.words) + 1)], len(self.words) + 1
        lengths = np.asarray(pc.utf8_length(self.words))
        for n in range(8, 2, -1):
            begun = pc.utf8_slice_codeunits(self.words, 0, n).dictionary_encode()
            columns.append(np.where(lengths >= n, np.asarray(begun.indices) + used, 0))
            used += len(begun.dictionary)
        return np.stack(columns, axis=1).astype("int32")

    def suspects(self, toxic: Sequence[int], clean: Sequence[int]) -> np.ndarray:
        """Whether each word has a beginning that sets toxic texts apart, beyond chance.

        A beginning counts if most texts with it are toxic, and if that evidence (a
        likelihood ratio) outweighs the number of beginnings that were looked at.  The
        longest beginning that is common enough to judge must agree, so that an
        ordinary word does not suffer from an insult that begins like it.
        """
        starts = self.starts()
        bad, good = np.zeros((2, int(starts.max(initial=0)) + 1), "int64")
        for texts, total in ((toxic, bad), (clean, good)):
            for i in texts:
                total[np.unique(starts[self.sets[i]])] += 1
        bad[0] = good[0] = 0
        both = bad + good
        share = len(toxic) / (len(toxic) + len(clean))
        least = np.log(np.count_nonzero((bad > 0) & (both > 2)) + 1)
        rate = bad / np.maximum(both, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            evidence = bad * np.log(rate / share) + np.where(good > 0, good * np.log((1 - rate) / (1 - share)), 0)
        telling = (rate > 0.7) & (evidence > least)
        longest = starts[np.arange(len(starts)), np.argmax(both[starts] > 2, axis=1)]  # the first one if none is common
        return telling[starts].any(axis=1) & (both[longest] > 2) & (bad[longest] > 0.7 * both[longest])


def _fit_words(insults: dict[str, int], ordinary: dict[str, int]) -> ToxicityModel:
    """A machine that tells ``insults`` from ``ordinary`` words, given in how many texts each stands.

    The first of both are the landmarks.
    """
    landmarks = [*list(insults)[: LANDMARKS // 2], *list(ordinary)[: LANDMARKS // 2]]
    places, weights = _summed(letters(landmarks))
    features = list(zip(places, weights))
    among = _kernel(places, weights, features)
    values, vectors = np.linalg.eigh(among)
    kept = values > 1e-6
    root = vectors[:, kept] / np.sqrt(values[kept])
    kernel = _kernel(*_summed(letters([*insults, *ordinary])), features)
    x = np.column_stack([kernel @ root, np.ones(len(kernel))])
    y = np.repeat([1.0, -1.0], [len(insults), len(ordinary)])
    often = np.array([*insults.values(), *ordinary.values()], "float64")
    often[y > 0] *= often[y < 0].sum() / often[y > 0].sum()
    fitted = _svm(x, y, COST * often)
    table = np.zeros(CODES**3)
    for (at, weight), beta in zip(features, root @ fitted[:-1]):
        np.add.at(table, at, beta * weight)
    return ToxicityModel(table, float(fitted[-1]))


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit a model on labelled texts.  Where no word sets the toxic ones apart, every text scores low."""
    held = _WordSets(texts)
    first = held.originals()
    bad, clean = [i for i in first if toxic[i]], [i for i in first if not toxic[i]]
    if not bad or not clean:
        return ToxicityModel(np.zeros(CODES**3), LOWEST)
    suspect = held.suspects(bad, clean)
    insults = held.most_common(bad, suspect, ORDINARY)
    suspect = np.asarray(pc.is_in(held.words, pa.array(insults, pa.string())))
    seen = held.most_common(clean, ~suspect, 20 * ORDINARY)
    if not insults or not seen:
        return ToxicityModel(np.zeros(CODES**3), LOWEST)
    del held
    usual = list(seen)
    ordinary = {w: seen[w] for w in usual[:ORDINARY]}
    model = _fit_words(insults, ordinary)
    for _ in range(ROUNDS):  # ordinary words that look worst come first, so that landmarks cover them
        hard = np.argsort(-model.words(usual), kind="stable")[: LANDMARKS // 4]
        ordinary = {usual[i]: seen[usual[i]] for i in hard} | ordinary  # keeps the order of the first
        model = _fit_words(insults, ordinary)

    margins = _Known(model).all_margins(pa.array(texts, pa.large_string()))
    x = np.column_stack([margins, np.ones(len(texts))])
    w = np.zeros(3)
    for _ in range(50):  # logistic regression by Newton's method; both weights are held at 0 or more
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (p - toxic) + PULL * w * (1, 1, 0)
        w = w - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag([PULL, PULL, 1e-6]), slope)
        w[:2] = np.maximum(w[:2], 0)
    return replace(model, worst=tuple(w.tolist()))


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> pd.DataFrame:
    """At most ``limit`` texts of each class for training, without those held out."""
    known = labels.filter("toxic is not null").filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    pick = lambda label: known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    chosen = pick(1).union(pick(0))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toPandas()


def held_out(key):
    """Whether a document is kept from training, to measure on."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on the labelled rows of ``docs`` (see :func:`labelled_texts`)."""
    rows = labelled_texts(docs, labels, limit).sort_values(["toxic", "text"])
    texts, toxic = rows["text"].fillna("").tolist(), rows["toxic"].to_numpy() == 1
    del rows
    model = train(texts, toxic)
    pa.default_memory_pool().release_unused()  # else this process keeps what training took
    return model


def score_texts(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row's whole text; empty and null texts score lowest."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # CODES ** 3 numbers
    name = uuid.uuid4().hex

    def score(texts: pa.Array) -> dict[str, list]:
        known = kept(name, lambda: _Known(shared.value))
        return {"score": shared.value.scores(known.text_margins(texts))}

    scored = scan_texts(docs, {"score": "double"}, score)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; other columns stay.

    Null and empty texts stay; repeated rows share their fate.
    """
    model = fit(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = uuid.uuid4().hex

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = kept(name, lambda: _Known(shared.value))
        margins = known.all_margins(pa.array(texts, pa.large_string(), from_pandas=True))
        return pd.Series(shared.value.scores(margins), dtype="float64")

    return limit_batches(docs).filter(score("text") < threshold)
