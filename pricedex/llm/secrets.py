"""Secret scan that links the parts of a credential.

Some finds are reported wherever they stand (*base* kinds): values assigned to a password-like name,
AWS-style access keys and long runs of hexadecimal digits. Other strings are too weak to report alone: an
account or client id, a long mixed token without a name, or a service address. A credential
consists of several such parts that are written down together. So each weak part is reported only if the parts
that complete it stand in its scope, a block of lines without a blank line between them, however long it is.

A text is scanned as a whole in its row, so no row meets another one and nothing is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedex.llm.staging import schema_with

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("identifier", "bare", "endpoint")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_IDENTIFIER = re.compile(r"""(?:client|account|access|user|key)[_-]?(?:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{4,}""", re.ASCII | re.IGNORECASE)
_BARE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_ENDPOINT = re.compile(r"""https?://[A-Za-z0-9.-]+(?::[0-9]+)?|\b(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,}""", re.ASCII | re.IGNORECASE)
_BLANK = re.compile(r"\n[\x20\t\r]*\n")

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Finds that need no other part: (start, end, kind), by start and kind."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def _mixed(token: str) -> bool:
    return any(c.isdigit() for c in token) and any(c.islower() for c in token) and any(c.isupper() for c in token)


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak parts that other parts of a credential complete: an identifier beside a secret, an unnamed
    token beside an identifier or address, an address beside both an identifier and a secret."""
    tokens = [(m.start(), m.end(), "bare") for m in _BARE.finditer(text) if _mixed(m[0])]
    tokens = _outside(tokens, base)
    if not tokens and not base:
        return []
    names = [(m.start(), m.end(), "identifier") for m in _IDENTIFIER.finditer(text)]
    places = [(m.start(), m.end(), "endpoint") for m in _ENDPOINT.finditer(text)]
    if not names and not places:
        return []
    blanks = [m.start() for m in _BLANK.finditer(text)]
    role = {"assign": "secret", "hex": "secret", "bare": "secret", "access": "identifier"}
    by_role: dict[str, tuple[list[int], list[int]]] = {}
    for kind in ("secret", "identifier", "endpoint"):
        spans = sorted(s for s in base + tokens + names + places if role.get(s[2], s[2]) == kind)
        ends, far = [], 0
        for _, end, _ in spans:
            far = max(far, end)
            ends.append(far)
        by_role[kind] = [s[0] for s in spans], ends

    def near(span: Span, kind: str) -> bool:
        """Whether a part of ``kind`` stands in the scope of ``span``."""
        block = bisect_left(blanks, span[0])
        low = blanks[block - 1] if block else 0
        high = blanks[block] if block < len(blanks) else len(text)
        starts, ends = by_role[kind]
        before = bisect_left(starts, high)
        return before > 0 and ends[before - 1] > low

    return ([s for s in names if near(s, "secret")]
            + [s for s in tokens if near(s, "identifier") or near(s, "endpoint")]
            + [s for s in places if near(s, "identifier") and near(s, "secret")])


def _outside(tokens: list[Span], base: list[Span]) -> list[Span]:
    """Tokens that overlap no base span."""
    starts = [s[0] for s in base]
    ends, far = [], 0
    for _, end, _ in base:
        far = max(far, end)
        ends.append(far)
    return [t for t in tokens if not (k := bisect_left(starts, t[1])) or ends[k - 1] <= t[0]]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = BASE_KINDS + WEAK_KINDS
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        base, spans = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            own = base_spans(text)
            both = sorted(own + linked_spans(text, own), key=lambda s: (s[0], order.index(s[2])))
            base.append([{"kind": k, "start": a, "end": b} for a, b, k in own])
            spans.append([{"kind": k, "start": a, "end": b} for a, b, k in both])
        yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(base, kind), pa.array(spans, kind)], ["doc", "base", "spans"])


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per document: ``doc`` (its other columns as a struct), ``base`` and ``spans``, arrays of
    (kind, start, end) in code points with the end exclusive. ``spans`` also has the linked weak parts.

    Null texts count as empty; repeated rows each get their own row.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).alias("none")])
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    slim = docs.select(rest.alias("rest"), F.col(text_col).alias("text"))
    schema = schema_with(slim.select(F.col("rest").alias("doc")), f"base {spans}, spans {spans}")
    return slim.mapInArrow(_scan, schema)
