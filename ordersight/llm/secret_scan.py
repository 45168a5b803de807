"""Secrets in free text: known forms, and strings that look random.

:func:`scan` finds assignments of credentials, cloud access keys and long hexadecimal strings
by pattern. It then slides a window over every other long unbroken string, keeps the window's
character counts up to date step by step, and reports the string when the Shannon entropy of
some window reaches the limit of the string's character class, unless an allow-list pattern
matches it.

A null text has no spans. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}")

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Bits per character that some window must reach, by class of the whole string. Strings
# of one class alone (letters, digits) are words, names and numbers.
ENTROPY_LIMITS = {"hex": 3.1, "alphanumeric": 3.7, "base64": 3.8}

# Long strings that are no secrets: placeholders, paths and slugs of words, UUIDs, dates.
ALLOWED = (
    r"(?i)example|sample|placeholder|dummy|redacted",
    r"(?i)^[a-z]+([/_=-]+[a-z]+|[/_=-]+[0-9]{1,4})*[/_=-]*$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[0-9/_=+-]+$",
)

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_PART = [c * log2(c) if c else 0.0 for c in range(WINDOW + 1)]


def character_class(text: str) -> str | None:
    """``hex``, ``alphanumeric`` or ``base64``; None for letters alone or digits alone."""
    if not re.search("[0-9]", text) or not re.search("[A-Za-z]", text):
        return None
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    return "alphanumeric" if text.isalnum() else "base64"


def peak_entropy(text: str) -> float:
    """The highest Shannon entropy, in bits per character, of any window of ``text``."""
    counts = Counter(text[:WINDOW])
    total = sum(_PART[c] for c in counts.values())
    least = total
    for gone, new in zip(text, text[WINDOW:]):
        if gone != new:
            total += _PART[counts[gone] - 1] - _PART[counts[gone]]
            counts[gone] -= 1
            total += _PART[counts[new] + 1] - _PART[counts[new]]
            counts[new] += 1
            least = min(least, total)
    size = min(WINDOW, len(text))
    return log2(size) - least / size if size else 0.0


def find_secrets(text: str, allowed: Sequence[re.Pattern]) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of one text, by start and then by kind."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX_STRING.finditer(text)]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        limit = ENTROPY_LIMITS.get(character_class(m[0]))
        if limit is None or any(s < m.end() and m.start() < e for _, s, e in known):
            continue
        if peak_entropy(m[0]) >= limit and not any(p.search(m[0]) for p in allowed):
            found.append(("entropy", *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan(
    docs: DataFrame, text: str, into: str = "secrets", allowed: Sequence[str] = ALLOWED
) -> DataFrame:
    """``docs`` with the column ``into``: an array of spans ``kind, start, end``."""
    patterns = list(map(re.compile, allowed))

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        found = (find_secrets(t.as_py(), patterns) for t in texts)
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in each] for each in found]
        return pa.array(rows, _ARROW_SPANS)

    return docs.withColumn(into, spans(F.coalesce(F.col(text), F.lit(""))))
