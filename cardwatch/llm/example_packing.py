"""Packing examples into training sequences under several limits at once (vector bin packing).

An example takes up tokens, one segment, and tokens that bear loss. A sequence has a
limit for each. The next example of a sequence is, among those that still fit, the
one whose demands have the largest dot product with what is left: it uses most of
what there is most of. Each task packs the rows it reads, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.batches import Rows, map_rows
from cardwatch.llm.token_ids import WordEncoder, read_tokenizer

END_OF_TEXT = 1
WAITING = 96  # examples, at least, among which the next one is chosen


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Example:
    key: object
    tokens: int
    loss_tokens: int
    start: int = 0  # tokens of the example that lie in earlier pieces


class Packer:
    """Turns a stream of examples into sequences, each a list of (example piece, length).

    With ``cut``, where every token bears loss, an example may be cut anywhere: what
    is left of a sequence is filled with the beginning of another example, and the
    very last tokens go into sequences whose lengths are powers of two, so that
    nothing is padded but sequences that reach the segment limit first.
    """

    def __init__(self, limits: Limits, cut: bool) -> None:
        self.limits, self.cut = limits, cut
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self.longest = min(limits.tokens, limits.loss_tokens)

    def pack(self, examples: Iterator[Example]) -> Iterator[list[tuple[Example, int]]]:
        waiting: list[Example] = []
        held = np.zeros(3)
        for example in examples:
            while self.cut and example.tokens >= self.longest:
                yield [(example, self.longest)]
                example = self._rest(example, self.longest)
            if example.tokens:
                waiting.append(example)
                held += example.tokens, 1, example.loss_tokens
            if len(waiting) >= 2 * WAITING and (held >= self.most).any():
                yield from self._sequences(waiting, WAITING)
                held = np.sum([(e.tokens, 1, e.loss_tokens) for e in waiting], axis=0, dtype=np.float64)
        yield from self._sequences(waiting, 0)

    @staticmethod
    def _rest(example: Example, taken: int) -> Example:
        return Example(example.key, example.tokens - taken, example.loss_tokens - taken, example.start + taken)

    def _sequences(self, waiting: list[Example], keep: int) -> Iterator[list[tuple[Example, int]]]:
        """Pack until at most ``keep`` examples wait, or what waits can't fill a sequence any more."""
        demands = np.array([(e.tokens, 1, e.loss_tokens) for e in waiting], np.float64).reshape(-1, 3)
        free = np.ones(len(waiting), bool)
        while (n := int(free.sum())) > keep and (keep == 0 or (demands[free].sum(0) >= self.most).any()):
            left, chosen = self.most.copy(), []
            while True:
                fits = free & (demands <= left).all(1)
                if not fits.any():
                    break
                worth = np.where(fits, (demands / self.most) @ (left / self.most), -1.0)
                best = int(worth.argmax())
                chosen.append((waiting[best], waiting[best].tokens))
                free[best] = False
                left -= demands[best]
            room = int(min(left[0], left[2]))
            if self.cut and room and left[1] and free.any():
                at = int(np.where(free, demands[:, 0], -1).argmax())
                chosen.append((waiting[at], room))
                waiting[at] = self._rest(waiting[at], room)
                demands[at, [0, 2]] -= room
                room = 0
            if self.cut and room and not free.any() and keep == 0:
                yield from self._powers_of_two(chosen)
            else:
                yield chosen
            if int(free.sum()) == n and not chosen:
                raise ValueError("an example exceeds a limit by itself")
        waiting[:] = [e for e, f in zip(waiting, free) if f]

    def _powers_of_two(self, chosen: list[tuple[Example, int]]) -> Iterator[list[tuple[Example, int]]]:
        total = sum(n for _, n in chosen)
        pieces = iter(chosen)
        example, length = next(pieces)
        while total:
            room = 1 << (total.bit_length() - 1)
            total -= room
            sequence = []
            while room:
                take = min(room, length)
                sequence.append((example, take))
                room, length = room - take, length - take
                example = self._rest(example, take)
                if not length and (room or total):
                    example, length = next(pieces)
            yield sequence


def _numbered(sequences: Iterator[list]) -> Iterator[tuple[int, list]]:
    """Sequence numbers that no two tasks share, and that a repeated task gives again."""
    first = TaskContext.get().partitionId() << 33
    for n, sequence in enumerate(sequences):
        yield first + n, sequence


def pack_examples(
    examples: DataFrame,
    id_col: str = "example_id",
    tokens_col: str = "tokens",
    loss_col: str = "loss_tokens",
    limits: Limits = Limits(),
    keep_loss: bool = False,
) -> DataFrame:
    """Place whole examples, such as conversations with masked prompts: ``example_id, sequence_id, offset, length``.

    With ``keep_loss``, ``loss_tokens`` follow.

    Every row comes back once. A NULL count is 0. An example that exceeds a limit by
    itself has a NULL sequence, and so has one without tokens.
    """

    def run(rows: Rows) -> Rows:
        unplaced = []

        def fitting() -> Iterator[Example]:
            for key, tokens, loss in rows:
                if 0 < tokens <= limits.tokens and loss <= limits.loss_tokens and limits.segments > 0:
                    yield Example(key, tokens, loss)
                else:
                    unplaced.append((key, None, None, tokens, loss))

        for sequence_id, sequence in _numbered(Packer(limits, cut=False).pack(fitting())):
            offset = 0
            for example, length in sequence:
                yield example.key, sequence_id, offset, length, example.loss_tokens
                offset += length
            yield from unplaced
            unplaced.clear()
        yield from unplaced

    own = examples.select(
        F.col(id_col).cast("string"), *(F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in (tokens_col, loss_col))
    )
    placed = map_rows(own, run, "example_id string, sequence_id long, offset long, length long, loss_tokens long")
    return placed if keep_loss else placed.drop("loss_tokens")


def pack_conversations(spark: SparkSession, turns: DataFrame, tokenizer_path: str | None = None, limits: Limits = Limits()) -> DataFrame:
    """Place whole conversations (conv_id, role, text) by :func:`pack_examples`: ``example_id, sequence_id, offset, length, loss_tokens``.

    Each turn has its text's tokens and END_OF_TEXT; only those of the assistant bear loss.
    NULL texts count as empty, and rows with a NULL conv_id form one conversation.
    """
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def count(rows: Rows) -> Rows:
        encoder = WordEncoder.shared(tokenizer.value)
        for conv_id, role, text in rows:
            tokens = len(encoder.encode(text)) // 4 + 1
            yield conv_id, tokens, tokens if role == "assistant" else 0

    own = turns.select(F.col("conv_id").cast("string"), "role", F.coalesce("text", F.lit("")))
    counted = map_rows(own, count, "example_id string, tokens long, loss_tokens long")
    examples = counted.groupBy("example_id").agg(F.sum("tokens").alias("tokens"), F.sum("loss_tokens").alias("loss_tokens"))
    return pack_examples(examples, limits=limits, keep_loss=True)


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    limits: Limits = Limits(segments=2048),
) -> DataFrame:
    """Tokenize documents and place every token in exactly one sequence.

    A document's ids are its text's, then END_OF_TEXT; a NULL text counts as empty.
    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. Pieces of a sequence follow each other without gaps. Rows that repeat an
    id are packed as documents of their own.
    """
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(rows: Rows) -> Rows:
        encoder = WordEncoder.shared(tokenizer.value)

        def examples() -> Iterator[Example]:
            for doc_id, text in rows:
                ids = encoder.encode(text) + END_OF_TEXT.to_bytes(4, "little")
                yield Example((doc_id, ids), len(ids) // 4, len(ids) // 4)

        for sequence_id, sequence in _numbered(Packer(limits, cut=True).pack(examples())):
            offset = 0
            for piece, length in sequence:
                doc_id, ids = piece.key
                own = memoryview(ids)[4 * piece.start : 4 * (piece.start + length)]
                yield doc_id, piece.start, length, crc32(own), len(ids) // 4, sequence_id, offset
                offset += length

    own = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))
    return map_rows(
        own,
        run,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
