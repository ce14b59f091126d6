"""Secrets in text: known forms by pattern, unknown ones by how badly they compress.

A string that looks random is nearly incompressible even for a compressor that
already knows the text around it and common identifiers. zstandard is primed with
both, and the bytes it still needs for a candidate are its novelty.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import sha256

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import Rows, map_rows

ASSIGN = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

# Words near which an unknown random string is worth reporting.
SENSITIVE = re.compile(r"(?i:passw|passphrase|secret|token|credential|bearer|authorization|private|signature|api.?key|access.?key)", re.ASCII)
# Every match of SENSITIVE and of ASSIGN holds one of these, so a text without them needs neither slow pattern.
HINTS = ("passw", "passphrase", "secret", "token", "credential", "bearer", "authorization", "private", "signature", "api", "access")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
REACH = 80  # characters between a sensitive word and a candidate on either side of it
AROUND = 400  # characters on either side that prime the compressor

# What code and prose around secrets is usually made of; none of it is novel.
IDENTIFIERS = (
    "access account address admin api application argument array author authorization base64 bearer branch bucket build "
    "certificate class client cluster commit config connection content context cookie credential database default "
    "environment error example export false function header host http https id import index instance integer key "
    "length license localhost message method module name null number object option package parameter password path "
    "port private production public query region release request response return secret server service session "
    "signature string system table test token true type update url user username value variable version warning"
).encode()
_PRIMED = zstandard.ZstdCompressor(
    level=19,
    dict_data=zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
    write_content_size=False,
)


def novelty(candidate: str, before: str = "", after: str = "") -> float:
    """Compressed bytes that the candidate adds to its surroundings, for each of its own, when common identifiers are known."""
    with_it = len(_PRIMED.compress(_block(before, candidate, after)))
    return (with_it - len(_PRIMED.compress(_block(before, "", after)))) / len(candidate)


def _block(before: str, candidate: str, after: str) -> bytes:
    # zstandard stores small blocks as they are, so identifiers also fill the block up.
    return IDENTIFIERS[:AROUND] + f"{before} {candidate} {after}".encode()


def hinted(text: str) -> bool:
    lower = text.lower()
    return any(hint in lower for hint in HINTS)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the known forms, leftmost and not overlapping within a kind."""
    spans = []
    if hinted(text):
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


class _Stretches:
    """Stretches of a text, given by ascending start, that can be asked in ascending order whether one meets another."""

    def __init__(self, spans: Iterable[tuple[int, int]]) -> None:
        self.spans = iter(spans)
        self.next, self.reach = next(self.spans, None), -1  # the first one not begun yet, and how far the others reach

    def meet(self, start: int, end: int) -> bool:
        while self.next and self.next[0] < end:
            self.reach = max(self.reach, self.next[1])
            self.next = next(self.spans, None)
        return start < self.reach


def novel_spans(text: str, known: list[tuple[int, int, int]], min_novelty: float) -> list[tuple[int, int, int]]:
    """Random-looking strings near a sensitive word that no known form covers."""
    if not hinted(text):
        return []
    near = _Stretches((word.start() - REACH, word.end() + REACH) for word in SENSITIVE.finditer(text))
    covered = _Stretches((start, end) for start, _, end in known)
    out = []
    for candidate in CANDIDATE.finditer(text):
        start, end = candidate.span()
        if not near.meet(start, end) or covered.meet(start, end) or not (DIGIT.search(text, start, end) and LETTER.search(text, start, end)):
            continue
        if novelty(text[start:end], text[max(0, start - AROUND) : start], text[end : end + AROUND]) >= min_novelty:
            out.append((start, 3, end))
    return out


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_novelty: float = 0.8
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_novel``.

    ``spans`` lists all findings as ``kind:start:end`` in code points, by start and
    then kind; ``base_sha256`` digests the same list without the novel ones. A NULL
    text counts as empty and has no findings. Whole texts are scanned, in time that grows
    with their length. Repeated rows are scanned each on its own.
    """

    def scan(rows: Rows) -> Rows:
        for doc_id, text in rows:
            known = known_spans(text)
            novel = novel_spans(text, known, min_novelty)
            counts = [sum(k == kind for _, k, _ in known) for kind in range(3)]
            yield doc_id, *counts, sha256(_joined(known).encode()).hexdigest(), _joined(sorted(known + novel)), len(novel)

    own = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))
    return map_rows(
        own,
        scan,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_novel long",
    )
