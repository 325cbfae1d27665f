"""Finds secrets in text, and credentials whose parts stand near each other.

Clear secrets (an assigned password or token, an access key, a long hex string) are
reported wherever they occur. Weak candidates, such as a user name, a host or a random
looking string, mean nothing alone: they are reported only when complementary parts of
one credential meet within a scope of text.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from estate_analytics.llm.shared import in_blocks, map_batches

#: Clear kinds, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex")
#: Parts that count only together, listed after the clear kinds.
WEAK_KINDS = ("identifier", "key", "endpoint")
SCOPE = 200

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ASSIGN_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    r"""\b(?:user(?:_?name|_?id)?|login|client_?id|account(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+_.-]{3,}""", re.I | re.A
)
_IDENTIFIER_NAMES = ("user", "login", "client", "account")
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+={0,2}(?![A-Za-z0-9+/_-])")
_ENDPOINT = re.compile(
    r"\b[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9._~:/?#@!$&'()*+,;=%-]{4,}"
    r"|\b(?:host(?:name)?|server|endpoint)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9.:-]{4,}",
    re.A,
)
_URL_PATH = re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9._~:/@!$&'()*+,;%-]+", re.A)
_ENDPOINT_NAMES = ("://", "host", "server", "endpoint")

Span = tuple[str, int, int]


def clear_secrets(text: str) -> list[Span]:
    """Spans (kind, start, end) that are secrets by themselves, in code points."""
    found: list[Span] = []
    lowered = text.lower()
    if any(name in lowered for name in _ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _looks_random(key: str) -> bool:
    kinds = (str.isupper, str.islower, str.isdigit)
    return all(any(map(kind, key)) for kind in kinds) and len(set(key)) >= 12


def linked_parts(text: str, clear: list[Span], scope: int = SCOPE) -> list[Span]:
    """The weak parts near enough to complementary ones.

    An interval join of the parts on their positions: two parts meet if they stand apart by
    at most ``scope`` characters, so none supports itself. A random looking key needs an
    identifier or an access key. A user name or an endpoint needs a secret: an assigned one, such a
    key, or a hex string that meets both a user name and an endpoint, since one alone may
    be a checksum. What stands inside a URL is part of the URL.
    """
    lowered = text.lower()
    identifiers: list[Span] = []
    endpoints: list[Span] = []
    if any(name in lowered for name in _IDENTIFIER_NAMES):
        identifiers = [("identifier", *m.span()) for m in _IDENTIFIER.finditer(text)]
    if any(name in lowered for name in _ENDPOINT_NAMES):
        endpoints = [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    access = [s for s in clear if s[0] == "access"]
    if not identifiers and not endpoints and not access:
        return []

    def near(parts: list[Span], others: list[Span]) -> list[Span]:
        # Matches of one kind don't overlap, so starts and ends are in one order.
        kept: set[Span] = set()
        for kind in {s[0] for s in others}:
            rows = sorted(s[1:] for s in others if s[0] == kind)
            starts, ends = [a for a, _ in rows], [b for _, b in rows]
            for part in parts:
                before = bisect.bisect_right(ends, part[1]) - 1
                after = bisect.bisect_left(starts, part[2])
                if (before >= 0 and ends[before] >= part[1] - scope) or (after < len(rows) and starts[after] <= part[2] + scope):
                    kept.add(part)
        return [p for p in parts if p in kept]

    taken = sorted(s[1:] for s in clear + endpoints)
    starts = [s for s, _ in taken]

    def free(start: int, end: int) -> bool:
        at = bisect.bisect_left(starts, end)
        return not any(e > start for _, e in taken[max(0, at - 4) : at])

    keys = [("key", *m.span()) for m in _KEY.finditer(text) if _looks_random(m[0]) and free(*m.span())]
    keys = near(keys, identifiers + access)
    hashes = near(near([s for s in clear if s[0] == "hex"], identifiers), endpoints)
    secrets = [s for s in clear if s[0] == "assign"] + keys + hashes
    return keys + near(identifiers, secrets) + near(endpoints, secrets + access)


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id, spans`` for every row; ``spans`` is an array of ``kind, start, end``.

    Positions count code points of the whole text, the end exclusive. Spans are sorted by
    start, then kind; those of different kinds may overlap. A null or empty text has none.
    Repeated rows stay repeated; other columns are ignored.
    """
    rank = {kind: k for k, kind in enumerate(KINDS + WEAK_KINDS)}

    def spans(text: str | None) -> list[dict]:
        if not text:
            return []
        clear = clear_secrets(text)
        found = sorted(clear + linked_parts(text, clear, scope), key=lambda s: (s[1], rank[s[0]]))
        return [{"kind": k, "start": a, "end": b} for k, a, b in found]

    def apply(rows: dict) -> dict:
        return {"doc_id": rows["doc_id"], "spans": [spans(text) for text in rows["text"]]}

    return map_batches(
        documents.select("doc_id", "text"), apply, "doc_id bigint, spans array<struct<kind:string,start:int,end:int>>"
    )


def redacted(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with every found span, overlapping ones merged, replaced by ``mark``.

    A hex string in the path of a URL names a page or a commit and stays.
    """
    if not text:
        return text
    clear = clear_secrets(text)
    found = sorted(s[1:] for s in clear + linked_parts(text, clear))
    if "://" in text:
        paths = [m.span() for m in _URL_PATH.finditer(text)]
        hashes = {s[1:] for s in clear if s[0] == "hex"}
        found = [s for s in found if s not in hashes or not any(a <= s[0] and s[1] <= b for a, b in paths)]
    parts, at = [], 0
    for start, end in found:
        if start >= at:
            parts += (text[at:start], mark)
        at = max(at, end)
    return "".join((*parts, text[at:]))


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced; ``n_chars``, if there is such a
    column, follows the new text. Null texts stay null, other columns as they are."""
    target = to_arrow_schema(documents.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            columns = dict(zip(target.names, block.columns, strict=True))
            texts = [redacted(text) for text in columns["text"].to_pylist()]
            columns["text"] = pa.array(texts, target.field("text").type)
            if "n_chars" in columns:
                lengths = [None if text is None else len(text) for text in texts]
                columns["n_chars"] = pa.array(lengths, target.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=target)

    return documents.mapInArrow(run, documents.schema)


def spans_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
