"""Lines and sentences that repeat across documents, found by hashing them.

Every line and every longer sentence is a unit. Their digests are grouped over all
documents, the earliest place of each stays, and the others are cut. A repeated passage
seldom begins and ends with a unit, so each cut is then extended word by word for as long
as the words around it are those around the earliest place. What was cut is told by
offsets into the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import Rows, map_rows
from cardwatch.session import work_root

WORD = re.compile(r"\S+")
SENTENCE_ENDS = frozenset(".!?")
LINE_WORDS = 3  # shorter lines and sentences are too often alike by chance
SENTENCE_WORDS = 6
NO_ID = 2**63 - 1

Range = tuple[int, int]  # of word numbers, end exclusive


def units(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Each unit's range in the text's words, and its words in lower case."""
    at = 0
    for line in text.lower().split("\n"):
        words = line.split()
        ends = [i for i, word in enumerate(words, 1) if word[-1] in SENTENCE_ENDS]
        if not ends or ends[-1] < len(words):
            ends.append(len(words))
        if len(words) >= LINE_WORDS:
            yield at, at + len(words), words
        if len(ends) > 1:
            begin = 0
            for end in ends:
                if end - begin >= SENTENCE_WORDS:
                    yield at + begin, at + end, words[begin:end]
                begin = end
        at += len(words)


def merged(ranges: list[Range]) -> list[Range]:
    """The ranges in order, those that touch as one."""
    out: list[Range] = []
    for begin, end in sorted(ranges):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def _hash_units(rows: Rows) -> Rows:
    for doc_id, digest, text in rows:
        for begin, end, words in units(text):
            code = xxhash.xxh3_64_intdigest(" ".join(words).encode())
            yield code - (1 << 63), doc_id, digest, begin, end


def _surroundings(rows: Rows) -> Rows:
    """For each edge of what is cut, and for both sides of each earliest unit, the words beyond, nearest first.

    They reach to the far end of the next longer sentence, over any short ones.
    """
    for doc_id, digest, text, shared in rows:
        codes = [crc32(word.encode()) - (1 << 31) for word in text.lower().split()]
        long_ones = [(begin, end) for begin, end, words in units(text) if len(words) >= SENTENCE_WORDS]
        stops = {1: sorted({end for _, end in long_ones} | {len(codes)}), -1: sorted({begin for begin, _ in long_ones} | {0}, reverse=True)}
        cut = merged([(u["begin"], u["end"]) for u in shared if u["repeated"]])
        edges = {1: {end for _, end in cut}, -1: {begin for begin, _ in cut}}
        for side, own in stops.items():
            place = 0
            for unit in sorted(shared, key=lambda u: side * u["end" if side > 0 else "begin"]):
                edge = unit["end" if side > 0 else "begin"]
                while place < len(own) - 1 and side * own[place] <= side * edge:
                    place += 1
                beyond = codes[edge : own[place]] if side > 0 else codes[own[place] : edge][::-1]
                if beyond and (not unit["repeated"] or edge in edges[side]):
                    yield unit["code"], side, unit["repeated"], doc_id, digest, edge, beyond


def _cut(rows: Rows) -> Rows:
    for doc_id, text, ranges in rows:
        kept, removed, at = [], [], 0
        if ranges:
            places = [m.span() for m in WORD.finditer(text)]
            for begin, end in merged([(r["begin"], r["end"]) for r in ranges]):
                start, stop = places[begin][0], places[end - 1][1]
                kept.append(text[at:start])
                removed.append({"start": start, "end": stop})
                at = stop
        kept.append(text[at:])
        yield None if doc_id == NO_ID else doc_id, "".join(kept), removed, sum(r["end"] - r["start"] for r in removed)


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, removed, n_removed`` for every row: the text without repeated passages, and where they stood.

    Lines of three words or more and sentences of six or more are cut where a document with
    a smaller id holds them, or the same text further up, regardless of case and white
    space; so are the words around them that stand there too. A passage without any such
    line or sentence of its own is not found. ``removed`` lists (start, end) in code points
    of the original text, end exclusive; ``n_removed`` is the characters cut.

    A NULL text counts as empty. Rows without id rank last. Rows that repeat an id with
    another text are documents of their own; rows equal in both are one, and all of them are cut alike.
    """
    spark = docs.sparkSession
    stored = work_root(spark, "passages")
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    document = ["doc_id", "digest"]

    map_rows(own, _hash_units, "code long, doc_id long, digest long, begin int, end int").write.parquet(f"{stored}/units")
    found = spark.read.parquet(f"{stored}/units")
    place = F.struct(*document, "begin")
    # The greatest place differs from the least where a unit repeats; both are found before the shuffle, also of a very common unit.
    first = found.groupBy("code").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("code", "first")
    shared = found.join(first, "code").withColumn("repeated", place > F.col("first"))
    shared.select("code", *document, "begin", "end", "repeated").write.parquet(f"{stored}/shared")
    shared = spark.read.parquet(f"{stored}/shared")

    by_document = shared.groupBy(*document).agg(F.collect_set(F.struct("code", "begin", "end", "repeated")).alias("shared"))
    schema = "code long, side int, repeated boolean, doc_id long, digest long, edge int, beyond array<int>"
    map_rows(own.join(by_document, document).select(*document, "text", "shared"), _surroundings, schema).write.parquet(f"{stored}/edges")
    edges = spark.read.parquet(f"{stored}/edges")
    earliest = edges.where("NOT repeated").groupBy("code", "side").agg(F.first("beyond").alias("there"))
    differs = F.array_position(F.zip_with("beyond", "there", lambda a, b: a.eqNullSafe(b)), False)
    alike = F.when(differs > 0, differs - 1).otherwise(F.size("beyond")).cast("int")
    more = edges.where("repeated").join(earliest, ["code", "side"]).withColumn("alike", alike).where("alike > 0")
    extended = more.select(
        *document, F.expr("IF(side > 0, edge, edge - alike)").alias("begin"), F.expr("IF(side > 0, edge + alike, edge)").alias("end")
    )
    ranges = shared.where("repeated").select(*document, "begin", "end").unionByName(extended)
    cut = ranges.groupBy(*document).agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    return map_rows(
        own.join(cut, document, "left").select("doc_id", "text", "ranges"),
        _cut,
        "doc_id long, text string, removed array<struct<start:long,end:long>>, n_removed long",
    )
