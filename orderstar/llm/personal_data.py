"""Personal data in texts, and the terms that would give it away.

Email addresses, IP addresses, card numbers and phone numbers are found by
pattern; each is a protected entity.  Removing them is not enough when words
of the same text are known to belong to them ("the mayor of ... wrote from ...").
How much a term tells about an entity is estimated from the whole corpus as
pointwise mutual information,

    PMI(entity; term) = log2(N * both / (entity_docs * term_docs)),

and a term discloses the entity if that reaches ``threshold`` times the
entity's own information content, log2(N / entity_docs).  Both are counted over whole
documents.  A term must share ``support`` documents with the entity, or all of
the entity's documents if it has fewer.  Disclosing terms are removed wherever
they stand in a text that holds the entity; entities are generalised to their
kind ("[email]").
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.text_spans import Span, ordered, sha256, written
from orderstar.llm.words import WORD, forget, limit_batches, scan_texts, slices, split_words
from orderstar.session import stage

KINDS = ("email", "ip", "card", "phone", "term")

SUPPORT = 3
THRESHOLD = 0.9

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){11,}")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(WORD)
_TERM = re.compile(r"\w(?:.*\w)?", re.DOTALL)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each "@" outwards, so that long runs without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def entities(text: str) -> list[Span]:
    """Email addresses, IP addresses, card numbers and phone numbers, leftmost first per kind."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return ordered(found, KINDS)


def terms(text: str, found: list[Span]) -> dict[str, list[str]]:
    """Where each term (lower-cased word without outer punctuation or digits) stands outside the entities, in writing."""
    places: dict[str, list[str]] = {}
    ahead = iter(sorted((start, end) for _, start, end in found))
    entity = next(ahead, None)
    for word in _WORD.finditer(text):
        m = _TERM.search(text, *word.span())
        if not m or any(c.isdigit() for c in m[0]):
            continue
        start, end = m.span()
        while entity and entity[1] <= start:
            entity = next(ahead, None)
        if not entity or end <= entity[0]:
            places.setdefault(m[0].lower(), []).append(f"term:{start}:{end}")
    return places


def mentions(docs: DataFrame) -> DataFrame:
    """What a scan of every whole ``text`` finds, one row per row of ``docs``.

    Columns: doc_id, mark (hash of the text), spans (of entities, in writing),
    n_email, n_ip, n_card, n_phone, base_sha256, and for texts with an entity
    ``entities`` (distinct), ``terms`` (distinct) and ``places`` (spans of each term).
    """

    def scan(texts: pa.Array) -> dict[str, list]:
        forget()
        made: dict[str, list] = {name: [] for name in added}
        for text in texts.to_pylist():
            text = text or ""
            found = entities(text)
            held = terms(text, found) if found else {}
            for kind in KINDS[:4]:
                made[f"n_{kind}"].append(sum(s[0] == kind for s in found))
            made["spans"].append(written(found))
            made["base_sha256"].append(sha256(written(found)))
            made["entities"].append(sorted({text[start:end] for _, start, end in found}))
            made["terms"].append(list(held))
            made["places"].append([",".join(spans) for spans in held.values()])
        return made

    added = {"n_email": "long", "n_ip": "long", "n_card": "long", "n_phone": "long"}
    added |= {"base_sha256": "string", "spans": "string", "entities": "array<string>"}
    added |= {"terms": "array<string>", "places": "array<string>"}
    marked = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    return scan_texts(marked, added, scan, keep=("doc_id", "mark"))


def term_documents(docs: DataFrame) -> DataFrame:
    """(term, term_docs): in how many texts each term stands, over all of them, counted within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            # Nothing may be left for the last batch, which needs its types all the same.
            batch = pa.RecordBatch.from_pydict({"term": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})
            seen.clear()
            return batch

        forget()
        for batch in batches:
            for part in slices(batch):
                words = split_words(part["text"])
                cores = [m[0].lower() if (m := _TERM.search(w)) else "" for w in words.distinct]
                for low, high in zip(words.offsets, words.offsets[1:]):
                    seen.update({cores[c] for c in set(words.codes[low:high].tolist())})
                if len(seen) > 250_000:
                    yield flush()
        yield flush()

    counts = limit_batches(docs).select("text").mapInArrow(count, "term string, n long")
    return counts.filter("term <> ''").groupBy("term").agg(F.sum("n").alias("term_docs"))


def disclosing_terms(docs: DataFrame, found: DataFrame, support: int = SUPPORT, threshold: float = THRESHOLD) -> DataFrame:
    """(mark, extra): for each text that holds any, all spans "term:start:end" of terms that disclose an entity in it.

    Copies of a text are counted together.  Entities that stand in the same
    texts are disclosed by the same terms, so they are treated as one group.
    """
    held = found.filter(F.size("entities") > 0).groupBy("mark")
    held = held.agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("entities", "terms", "places")])
    held = stage(held, "disclosure-texts")
    documents = found.count()

    named = held.select("mark", "copies", F.explode("entities").alias("entity"))
    texts = F.struct(F.sum("copies").alias("entity_docs"), F.bit_xor(F.xxhash64("mark")).alias("texts"))
    groups = named.join(named.groupBy("entity").agg(texts.alias("group")), "entity")
    groups = stage(groups.select("mark", "copies", "group").distinct(), "disclosure-groups")
    places = held.select("mark", F.inline(F.arrays_zip("terms", "places"))).withColumnRenamed("terms", "term")
    near = groups.join(places, "mark")

    pairs = near.groupBy("group", "term").agg(F.sum("copies").alias("both"))
    pairs = pairs.filter(F.col("both") >= F.least(F.lit(support), F.col("group.entity_docs")))
    known = pairs.join(term_documents(docs), "term")
    information = F.log2(F.lit(documents) / F.col("group.entity_docs"))
    mutual = F.log2(F.lit(float(documents)) * F.col("both") / F.col("group.entity_docs") / F.col("term_docs"))
    telling = known.filter((information > 0) & (mutual >= threshold * information)).select("group", "term")
    marked = near.join(telling, ["group", "term"]).select("mark", "places").distinct()
    extra = marked.groupBy("mark").agg(F.array_join(F.collect_list("places"), ",").alias("extra"))  # the terms of one text
    return extra.withColumn("extra", F.split("extra", ","))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each row's whole ``text`` (null: empty), and the terms that disclose it.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the
    entities' spans), spans (all of them, in order) and n_term.
    """
    found = stage(mentions(docs), "personal-mentions")
    extra = disclosing_terms(docs, found)
    rows = found.drop("entities", "terms", "places").join(extra, "mark", "left")
    spans = F.concat(F.filter(F.split("spans", ","), lambda s: s != ""), F.coalesce("extra", F.array().cast("array<string>")))
    place = lambda s: F.struct(
        F.split(s, ":")[1].cast("int"), F.array_position(F.array(*map(F.lit, KINDS)), F.split(s, ":")[0]), s.alias("s")
    )
    return rows.select(
        *["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"],
        F.array_join(F.transform(F.array_sort(F.transform(spans, place)), lambda x: x["s"]), ",").alias("spans"),
        F.coalesce(F.size("extra"), F.lit(0)).cast("long").alias("n_term"),
    )


def generalised(text: str, extra: list[str]) -> str:
    """``text`` with entities replaced by their kind in brackets, and the ``extra`` terms removed."""
    spans = entities(text) + [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in extra)]
    parts, at = [], 0
    for kind, start, end in ordered(spans, KINDS):
        if start >= at:
            parts += [text[at:start], "" if kind == "term" else f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data generalised to its kind and disclosing terms removed.

    All rows and the other columns stay as they are; null texts stay null.
    """
    extra = stage(disclosing_terms(docs, stage(mentions(docs), "personal-mentions")), "personal-terms")

    @F.pandas_udf("string")
    def clean_text(texts: pd.Series, extras: pd.Series) -> pd.Series:
        made = [None if t is None else generalised(t, [] if e is None else list(e)) for t, e in zip(texts, extras)]
        return pd.Series(made, dtype="object")

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("mark"))
    clean = rows.join(extra, "mark", "left").withColumn("clean", clean_text("row.text", "extra"))
    return clean.select(*[F.col("clean").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
