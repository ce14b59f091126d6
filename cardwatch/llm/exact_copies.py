"""Exact copies of documents, found by comparing complete texts (Grace hash deduplication).

Texts are shuffled by their hash, so equal texts meet in one task. There they go
into an open-addressing table that compares complete content. When the distinct
texts of a task outgrow its memory budget, its records are partitioned by further
bits of the hash into spill files and each file is treated the same way, as deep
as needed. Spill files are scratch of one task attempt, like the files a sort
spills: nothing else reads them, and they go when the attempt ends.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import Rows, map_rows

MEMORY_BYTES = 64 << 20  # distinct text that one task holds before it spills
FAN_OUT_BITS = 4
HASH_BITS = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class ContentTable:
    """Open-addressing hash table from complete texts to their smallest id and number of rows."""

    def __init__(self) -> None:
        self.entries: list[list] = []  # [hash, text, smallest id, rows]
        self.slots = [-1] * 1024
        self.text_bytes = 0

    def add(self, code: int, text: str, doc_id: int | None, rows: int) -> None:
        slot = self._find(code, text)
        if self.slots[slot] >= 0:
            entry = self.entries[self.slots[slot]]
            entry[2] = _smaller(entry[2], doc_id)
            entry[3] += rows
            return
        self.slots[slot] = len(self.entries)
        self.entries.append([code, text, doc_id, rows])
        self.text_bytes += len(text) + 200
        if 2 * len(self.entries) > len(self.slots):
            self._grow()

    def _find(self, code: int, text: str) -> int:
        mask = len(self.slots) - 1
        slot = code & mask
        while (at := self.slots[slot]) >= 0:
            entry = self.entries[at]
            if entry[0] == code and entry[1] == text:
                break
            slot = (slot + 1) & mask
        return slot

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for at, entry in enumerate(self.entries):
            slot = entry[0] & mask
            while self.slots[slot] >= 0:
                slot = (slot + 1) & mask
            self.slots[slot] = at


def _smaller(a: int | None, b: int | None) -> int | None:
    return a if b is None or (a is not None and a <= b) else b


def group_texts(records: Iterable[tuple], memory_bytes: int = MEMORY_BYTES, used_bits: int = 0) -> Iterator[tuple]:
    """Merge (hash, text, smallest id, rows) records of equal text; each distinct text comes out once."""
    table = ContentTable()
    records = iter(records)
    for record in records:
        table.add(*record)
        if table.text_bytes > memory_bytes and used_bits < HASH_BITS:
            break
    else:
        yield from (tuple(e) for e in table.entries)
        return
    with ExitStack() as scratch:
        folder = scratch.enter_context(tempfile.TemporaryDirectory(prefix="copies-"))
        paths = [f"{folder}/{i}" for i in range(1 << FAN_OUT_BITS)]
        with ExitStack() as writing:
            files = [writing.enter_context(open(p, "wb")) for p in paths]
            for source in (table.entries, records):
                for record in source:
                    # The low bits place a text in a table, so files are chosen by the high ones.
                    part = (record[0] >> (HASH_BITS - FAN_OUT_BITS - used_bits)) & (len(files) - 1)
                    pickle.dump(tuple(record), files[part], protocol=pickle.HIGHEST_PROTOCOL)
        del table
        for path in paths:
            yield from group_texts(_spilled(path), memory_bytes, used_bits + FAN_OUT_BITS)


def _spilled(path: str) -> Iterator[tuple]:
    with open(path, "rb") as file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def _collapse(rows: Rows) -> Rows:
    """Merge equal texts that lie close together, before the shuffle: a very common text then moves once per stretch of rows."""
    held: dict[str, list] = {}
    size = 0
    for code, text, doc_id in rows:
        entry = held.get(text)
        if entry is None:
            held[text] = [code, text, doc_id, 1]
            size += len(text) + 200
        else:
            entry[2] = _smaller(entry[2], doc_id)
            entry[3] += 1
        if size > MEMORY_BYTES // 4:
            yield from map(tuple, held.values())
            held, size = {}, 0
    yield from map(tuple, held.values())


def _groups(rows: Rows) -> Rows:
    unsigned = ((code & (2**HASH_BITS - 1), text, doc_id, n) for code, text, doc_id, n in rows)
    for _, text, doc_id, n in group_texts(unsigned):
        yield sha256(text.encode()).hexdigest(), doc_id, n


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: which row of its group of equal texts stays, and how large the group is.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal when
    they are after :func:`normalised`. The smallest id of a group stays; NULL ids
    come last, and in a group of only NULL ids every row is kept, since nothing tells
    them apart. Rows that repeat the id of the row that stays are kept alike. NULL
    and empty texts form one group. Other columns of ``docs`` play no part.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    texts = own.select(F.xxhash64("text").alias("code"), "text", "doc_id")
    collapsed = map_rows(texts, _collapse, "code long, text string, keep_id long, n long")
    groups = map_rows(
        collapsed.repartition(F.col("code")), _groups, "text_sha256 string, keep_id long, group_size long"
    )
    members = own.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    # The digest only leads a row to its group; one very common text is a skewed join key, which adaptive execution splits.
    return members.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, with all its columns, without the rows that :func:`find_exact_copies` doesn't keep."""
    found = find_exact_copies(docs, id_col, text_col)
    # An id alone doesn't name a row when ids repeat or are missing, so the text's digest goes with it.
    dropped = found.where(~F.col("kept")).select("doc_id", "text_sha256").distinct()
    same = docs[id_col].cast("long").eqNullSafe(dropped["doc_id"]) & (
        F.sha2(normalised(docs[text_col]), 256) == dropped["text_sha256"]
    )
    return docs.join(dropped, same, "left_anti")
