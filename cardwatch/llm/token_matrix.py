"""Packed matrices of token ids, by best-fit-decreasing.

Documents are tokenized, overlong ones are split without loss, and the pieces, the
longest first, each go to the row with the least room that still suffices. A segment
tree over the possible amounts of room finds that row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.batches import Rows, map_rows
from cardwatch.llm.token_ids import WordEncoder, read_tokenizer

END_OF_TEXT = 1
PADDING = 0
WINDOW_TOKENS = 4 << 20  # tokens packed together; bounds a task's memory


class RoomTree:
    """Open rows by their room, with the smallest sufficient room found in logarithmic time."""

    def __init__(self, longest: int) -> None:
        self.size = 1 << longest.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(longest + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """(room, row) of an open row with the least room of at least ``needed``, removed from the tree."""
        node = needed + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.rows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: list[int], longest: int) -> list[list[int]]:
    """Numbers of the pieces in each row; no length may exceed ``longest``."""
    tree, rows = RoomTree(longest), []
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = tree.take(lengths[piece])
        if found is None:
            rows.append([])
            found = longest, len(rows) - 1
        room, row = found
        rows[row].append(piece)
        if room > lengths[piece]:
            tree.add(room - lengths[piece], row)
    return rows


def token_matrix(
    spark: SparkSession,
    docs: DataFrame,
    length: int = 2048,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per packed sequence, to be written as it is: ``sequence_id, ids, cumulative_lengths, position_resets, doc_ids, starts``.

    ``ids`` holds ``length`` little-endian 16-bit ids, padded with PADDING; stacked, they
    form the matrix. ``cumulative_lengths`` starts with 0 and ends with the tokens used, as
    attention over packed segments expects it. ``position_resets`` are the offsets at which
    positions start again from 0. ``doc_ids`` and ``starts`` tell which document each segment
    comes from and how many of its tokens precede it. A document ends with END_OF_TEXT; a
    NULL text counts as empty. Every token lands in exactly one place.
    """
    content = read_tokenizer(tokenizer_path)
    tokenizer = spark.sparkContext.broadcast(content)

    def run(rows: Rows) -> Rows:
        encoder = WordEncoder.shared(tokenizer.value)
        if encoder.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the tokenizer has more ids than 16 bits hold")
        first = TaskContext.get().partitionId() << 33
        n = 0
        for pieces in _windows(rows, encoder, length):
            for row in best_fit_decreasing([len(p[2]) for p in pieces], length):
                yield first + n, *_sequence([pieces[i] for i in row], length)
                n += 1

    own = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))
    return map_rows(
        own,
        run,
        "sequence_id long, ids binary, cumulative_lengths array<int>, position_resets array<int>, "
        "doc_ids array<long>, starts array<long>",
    )


def _windows(rows: Rows, encoder: WordEncoder, length: int) -> Iterator[list[tuple]]:
    """Pieces (document, start, ids) of about WINDOW_TOKENS tokens at a time."""
    pieces, tokens = [], 0
    for doc_id, text in rows:
        ids = np.frombuffer(encoder.encode(text) + END_OF_TEXT.to_bytes(4, "little"), "<u4").astype("<u2")
        pieces += [(doc_id, start, ids[start : start + length]) for start in range(0, len(ids), length)]
        tokens += len(ids)
        if tokens >= WINDOW_TOKENS:
            yield pieces
            pieces, tokens = [], 0
    if pieces:
        yield pieces


def _sequence(pieces: list[tuple], length: int) -> tuple:
    ends = np.cumsum([len(ids) for _, _, ids in pieces]).tolist()
    padding = np.full(length - ends[-1], PADDING, "<u2")
    ids = np.concatenate([*(ids for _, _, ids in pieces), padding]).tobytes()
    return ids, [0, *ends], [0, *ends[:-1]], [p[0] for p in pieces], [p[1] for p in pieces]
