"""Secrets in texts: known forms, and random strings found by token efficiency.

Three forms are found by pattern: values assigned to names like ``password``,
access key ids, and hexadecimal runs.  Other secrets show in how badly they
compress: a tokenizer that learned ordinary text needs a token for every two
characters or less of a random string.  Where a readable name or path is joined
to such a string, the part between separators that fails is reported.  Digests,
UUIDs and numbers that are known to be public identifiers are left out of that test.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from orderstar.llm.text_spans import Span, ordered, sha256, written
from orderstar.llm.words import scan_texts

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Strings worth the token test: 20 characters or more of base64 and the like, whole runs only.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])")

#: Public by nature: MD5, SHA-1, SHA-256 and SHA-512 digests, UUIDs, and plain numbers.
_IDENTIFIER = (
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
)
KNOWN = re.compile(rf"(?:{_IDENTIFIER}|[0-9_/+=-]+)")

#: Parts of a run between separators, and digests and UUIDs that are parts of one.
PART = re.compile(r"[^=/_-]+")
KNOWN_PART = re.compile(rf"(?<![A-Za-z0-9+])(?:{_IDENTIFIER})(?![A-Za-z0-9+])")

#: Shortest random string.
LEAST = 20

#: Random base64 has about 1.5 characters per token, identifiers made of words 3 or more.
MAX_CHARS_PER_TOKEN = 2.0

#: How the vocabulary's training text was split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoding(ranks_file: str):
    """The tiktoken encoding of a rank file; loaded once per Python worker."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def known_forms(text: str) -> list[Span]:
    """Assigned values of 12 characters or more, access key ids of 18 or more, hexadecimal runs of 16 or more."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _mixed(run: str) -> bool:
    return bool(re.search("[0-9]", run) and re.search("[A-Za-z]", run))


def random_parts(run: str, ranks_file: str) -> list[tuple[int, int]]:
    """Where random strings stand in a run that is readable as a whole.

    Each part between separators counts by its tokens beyond one for every
    MAX_CHARS_PER_TOKEN characters; plain numbers count as readable.  Of all
    stretches of neighbouring parts with LEAST characters or more, the one with
    the highest sum is taken if that is not negative, then those on either side of it.
    """
    parts = [m.span() for m in PART.finditer(run)]
    tokens = encoding(ranks_file).encode_ordinary_batch([run[a:b] for a, b in parts], num_threads=1)
    excess = [
        -(b - a) if run[a:b].isdigit() else MAX_CHARS_PER_TOKEN * len(t) - (b - a) for (a, b), t in zip(parts, tokens)
    ]
    sums = [0, *accumulate(excess)]
    found, open_ranges = [], [(0, len(parts))]
    while open_ranges:
        low, high = open_ranges.pop()
        best, first, start = None, low, low
        for last in range(low, high):
            while start <= last and parts[last][1] - parts[start][0] >= LEAST:
                first = start if sums[start] <= sums[first] else first
                start += 1
            if start > low and (best is None or sums[last + 1] - sums[first] > best[0]):
                best = (sums[last + 1] - sums[first], first, last)
        if best and best[0] >= 0:
            _, first, last = best
            if _mixed(run[parts[first][0] : parts[last][1]]):
                found.append((parts[first][0], parts[last][1]))
            open_ranges += [(low, first), (last + 1, high)]
    return sorted(found)


def random_strings(text: str, known: list[Span], ranks_file: str) -> list[Span]:
    """Strings of mixed letters and digits with few characters per token, outside the spans already known."""
    found = []
    for m in CANDIDATE.finditer(text):
        run = m[0]
        if not _mixed(run) or KNOWN.fullmatch(run):
            continue
        taken = [(s - m.start(), e - m.start()) for _, s, e in known if s < m.end() and m.start() < e]
        if not taken and len(run) <= MAX_CHARS_PER_TOKEN * len(encoding(ranks_file).encode_ordinary(run)):
            found.append(("random", *m.span()))
            continue
        at = 0
        for start, end in [*sorted(taken + [k.span() for k in KNOWN_PART.finditer(run)]), (len(run), len(run))]:
            if start - at >= LEAST:
                found += [("random", m.start() + at + a, m.start() + at + b) for a, b in random_parts(run[at:start], ranks_file)]
            at = max(at, end)
    return found


def find_secrets(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Secrets in each row's whole ``text`` (null: empty): counts per form, and all spans in writing.

    ``ranks_file`` is a tiktoken rank file that every executor can read; by
    default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names.
    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans found
    by pattern), spans, n_random.  Repeated rows give repeated results.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def scan(texts: pa.Array) -> dict[str, list]:
        made: dict[str, list] = {name: [] for name in added}
        for text in texts.to_pylist():
            text = text or ""
            base = ordered(known_forms(text), KINDS)
            more = random_strings(text, base, ranks_file)
            for kind in KINDS[:3]:
                made[f"n_{kind}"].append(sum(s[0] == kind for s in base))
            made["base_sha256"].append(sha256(written(base)))
            made["spans"].append(written(ordered(base + more, KINDS)))
            made["n_random"].append(len(more))
        return made

    added = {"n_assign": "long", "n_access": "long", "n_hex": "long"}
    added |= {"base_sha256": "string", "spans": "string", "n_random": "long"}
    return scan_texts(docs, added, scan)
