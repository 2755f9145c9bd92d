"""Marked passages of texts: their order, their written form and their hash."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

Span = tuple[str, int, int]


def ordered(spans: Sequence[Span], kinds: Sequence[str]) -> list[Span]:
    """Spans (kind, start, end) by start, then by the place of their kind in ``kinds``."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def written(spans: Sequence[Span]) -> str:
    """``kind:start:end``, comma-joined; code points, end exclusive."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
