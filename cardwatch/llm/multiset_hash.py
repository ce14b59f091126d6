"""Fingerprints of documents as homomorphic hashes of the multiset of their paragraphs.

Each paragraph is hashed into a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors modulo powers of two. So the order of paragraphs doesn't
matter, equal multisets have equal fingerprints, and inserting or deleting a
paragraph adds or subtracts its vector without reading the rest of the text.

A vector has two parts. EXACT_LANES lanes modulo 2**64 hold a digest of the whole
paragraph and tell different documents apart. WIDTH lanes modulo 2**16 hold a
signed count of the paragraph's short word sequences; the angle between two such
sums estimates how much text two documents share.
"""

from __future__ import annotations

import base64
from hashlib import blake2b, sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.batches import Rows, map_rows

EXACT_LANES = 4
WIDTH = 256
SEQUENCE_BYTES = 16  # a word sequence is what follows a word's start, about three words

_SKIPPED = np.zeros(256, bool)  # white space, and the padding behind a paragraph
_SKIPPED[[0, 9, 10, 11, 12, 13, 32]] = True
_PARAGRAPHS = np.uint64(0xFFFFF)  # bits of a sorted sequence that number its paragraph
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _sequence_counts(text: str) -> np.ndarray:
    """Signed counts, in WIDTH lanes, of the word sequences of each paragraph, summed over the paragraphs.

    A sequence ends with its paragraph and counts once in it, so the sum over paragraphs is the sum of what each gives alone.
    """
    data = (text + "\n").encode().replace(b"\n", b"\n" + bytes(SEQUENCE_BYTES))
    raw = np.frombuffer(data, np.uint8)[:-SEQUENCE_BYTES]
    inside = raw > 32
    inside |= ~_SKIPPED[raw]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(inside) and inside[0]:
        starts = np.concatenate(([0], starts))
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = words[starts] * _MIX[0]
    mixed ^= mixed >> np.uint64(29)
    mixed = (mixed + words[starts + 8]) * _MIX[1]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX[0]
    # Sorting by sequence and paragraph brings repeats together.
    paragraph = np.searchsorted(np.flatnonzero(raw == 10), starts).astype(np.uint64)
    keyed = (mixed & ~_PARAGRAPHS) | (paragraph & _PARAGRAPHS)
    keyed.sort()
    keyed = keyed[np.concatenate(([True], keyed[1:] != keyed[:-1]))] if len(keyed) else keyed
    lane = (keyed >> np.uint64(40)).astype(np.int64) % WIDTH
    sign = 1.0 - 2.0 * (keyed >> np.uint64(63)).astype(np.float64)
    return np.bincount(lane, sign, WIDTH).astype(np.int64).astype(np.uint16)


def _digests(text: str) -> np.ndarray:
    """Sum of the digests of the text's paragraphs, EXACT_LANES lanes."""
    joined = b"".join([blake2b(p, digest_size=8 * EXACT_LANES).digest() for p in text.encode().split(b"\n")])
    return np.frombuffer(joined, "<u8").reshape(-1, EXACT_LANES).sum(0, dtype=np.uint64)


class MultisetHash:
    """The running fingerprint of a multiset of paragraphs."""

    def __init__(self) -> None:
        self.exact = np.zeros(EXACT_LANES, np.uint64)
        self.counts = np.zeros(WIDTH, np.uint16)

    @classmethod
    def of(cls, text: str) -> MultisetHash:
        out = cls()
        out.insert(text)
        return out

    def insert(self, paragraphs: str) -> None:
        """Add one paragraph, or several that line feeds divide."""
        self.exact += _digests(paragraphs)
        self.counts += _sequence_counts(paragraphs)

    def delete(self, paragraphs: str) -> None:
        """Take away paragraphs that were inserted before."""
        self.exact -= _digests(paragraphs)
        self.counts -= _sequence_counts(paragraphs)

    def likeness(self, other: MultisetHash) -> float:
        """1 for equal fingerprints, about 0 for unrelated ones: shared over all word sequences, as far as the counts tell."""
        if (self.exact == other.exact).all() and (self.counts == other.counts).all():
            return 1.0
        a, b = (x.counts.astype(np.int16).astype(np.float64) for x in (self, other))
        shared = a @ b
        either = a @ a + b @ b - shared
        return float(min(1.0, max(0.0, shared / either))) if either > 0 else 0.0

    def __str__(self) -> str:
        data = self.exact.astype("<u8").tobytes() + self.counts.astype("<u2").tobytes()
        return base64.b64encode(data).decode()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every row; a NULL text counts as empty, and equal texts get equal fingerprints."""

    def run(rows: Rows) -> Rows:
        for doc_id, text in rows:
            yield doc_id, str(MultisetHash.of(text))

    own = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))
    return map_rows(own, run, "doc_id long, fingerprint string")


def spliced(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of the following one."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare_with_edited(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react to an edit: each document against itself with the last third replaced by its neighbour's text.

    The neighbour is the document with the next smaller id; the smallest id's is the
    largest. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Rows with equal or NULL ids follow each other in the
    order of their texts, NULL ids last.

    Ranges of ids become partitions, so each text is shuffled once. A range's last
    document needs the first one of the next range, which is copied to it: one row for
    each partition.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    splits = own.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or []
    splits = sorted({s for s in splits})
    # Range 0 has the largest ids; NULL ids belong to the last range.
    above = F.size(F.filter(F.array(*map(F.lit, splits)), lambda s: s > F.col("doc_id"))) if splits else F.lit(0)
    last = len(splits)
    ranged = own.withColumn("part", F.coalesce(F.when(F.col("doc_id").isNull(), F.lit(last)).otherwise(above), F.lit(last)))
    first_rows = {
        r.part: r.first for r in ranged.groupBy("part").agg(F.max("doc_id").alias("first")).collect()
    }
    present = sorted(first_rows)
    guests = [(part, first_rows[present[(i + 1) % len(present)]]) for i, part in enumerate(present)]
    by_id: dict[int | None, list[int]] = {}
    for part, first in guests:
        by_id.setdefault(first, []).append(part)
    none = F.array().cast("array<int>")
    without_id = F.array(*map(F.lit, by_id.pop(None))) if None in by_id else none
    wanted = none
    if by_id:
        ranges = F.map_from_arrays(F.array(*map(F.lit, by_id)), F.array(*(F.array(*map(F.lit, to)) for to in by_id.values())))
        wanted = F.coalesce(F.element_at(ranges.cast("map<bigint,array<int>>"), F.col("doc_id")), none)
    wanted = F.when(F.col("doc_id").isNull(), without_id).otherwise(wanted)
    # A guest sorts behind the range's own rows.
    copies = F.concat(
        F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))),
        F.transform(wanted, lambda p: F.struct(p.alias("part"), F.lit(True).alias("guest"))),
    )
    placed = ranged.select("doc_id", "text", F.explode(copies).alias("at")).select("at.part", "at.guest", "doc_id", "text")
    ordered = placed.repartitionById(max(1, last + 1), F.col("part")).sortWithinPartitions(
        "part", "guest", F.col("doc_id").desc_nulls_last(), "text"
    )
    return map_rows(
        ordered,
        _compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def _compare(rows: Rows) -> Rows:
    previous = None
    for part, guest, doc_id, text in rows:
        if previous is not None and previous[0] == part:
            if previous[1]:  # only the first guest follows the range; others share its id
                continue
            current = MultisetHash.of(text)
            yield _compared(*previous[2:], text, current)
        else:
            current = MultisetHash.of(text)
        previous = (part, guest, doc_id, text, current)


def _compared(doc_id: int, text: str, own: MultisetHash, following: str, next_hash: MultisetHash) -> tuple:
    changed = spliced(text, following)
    edited = MultisetHash.of(changed)
    return (
        doc_id, len(text), sha256(changed.encode()).hexdigest(), str(own), str(edited),
        own.likeness(edited), own.likeness(next_hash),
    )
