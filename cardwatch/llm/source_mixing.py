"""An order of documents in which every source keeps its target weight (Pfair scheduling).

Each source's documents stand in a row, by their hashed ids, that is cut into blocks of
equally many characters. Of a source with weight w, block j may
start at slot floor(j / w) and has to be placed before slot ceil((j + 1) / w); taking the
eligible block with the earliest deadline at each slot meets all deadlines, so at any
point each source is less than one block from its share. When a source has no blocks
left, the others go on with its share divided among them, so every document has a place.

Weights are whole numbers of slots in a period, so the schedule repeats: one period is
worked out for each set of sources that still have blocks, and the slot of a block
follows by arithmetic. Nothing but the list of sources is handled in one place.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD = 1024
BLOCK_CHARS = 1 << 16
BUCKET_BLOCKS = 16  # blocks' worth of text over which one task adds up lengths

_PHASE = "array<struct<first:long,until:long,base:long,quota:long,period:long,slots:array<long>>>"


def quotas(weights: Mapping[str, float], period: int) -> dict[str, int]:
    """Whole numbers of slots in a period, by largest remainder, at least one for every source."""
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    out = {s: max(1, int(x)) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (out[s] - exact[s], s)):
        if sum(out.values()) >= period:
            break
        out[s] += 1
    while (over := sum(out.values()) - period) > 0:
        largest = max(out, key=lambda s: (out[s], s))
        out[largest] -= min(over, max(1, out[largest] // 2))
    return out


def one_period(quota: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of each source, by earliest deadline among the released blocks."""
    period = sum(quota.values())
    slots: dict[str, list[int]] = {s: [] for s in quota}
    waiting = [(0, s) for s in sorted(quota)]  # (release, source) of each source's next block
    heapq.heapify(waiting)
    released: list[tuple[int, str]] = []  # (deadline, source)
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, s = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(len(slots[s]) + 1) * period // quota[s]), s))
        _, s = heapq.heappop(released)
        slots[s].append(slot)
        if len(slots[s]) < quota[s]:
            heapq.heappush(waiting, (len(slots[s]) * period // quota[s], s))
    return slots


def phases(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, list[tuple]]:
    """For each source, the stretches of its blocks that follow one periodic schedule."""
    left = {s: n for s, n in blocks.items() if n > 0}
    placed = dict.fromkeys(left, 0)
    out: dict[str, list[tuple]] = {s: [] for s in left}
    base = 0
    while left:
        quota = quotas({s: weights[s] for s in left}, max(PERIOD, 16 * len(left)))
        slots, period = one_period(quota), sum(quota.values())
        length = min(n * period // quota[s] for s, n in left.items())
        whole, rest = divmod(length, period)
        for s in list(left):
            n = whole * quota[s] + sum(x < rest for x in slots[s])
            if n:
                out[s].append((placed[s], placed[s] + n, base, quota[s], period, slots[s]))
            placed[s] += n
            left[s] -= n
            if not left[s]:
                del left[s]
        base += length
    return out


def _place(
    spark: SparkSession,
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    block_chars: int,
    id_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """These columns of ``docs`` as ``mix_row``, each row with its block, slot, release and deadline.

    A document's block follows from the characters of its source before it. Sources are
    divided into buckets by hashed ids: the buckets' totals are added up first, then the
    lengths within each, so a source with a large share of all text is spread over many tasks.
    """
    # A leading mark tells the source NULL from an empty name.
    name = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col("source")))
    text = F.coalesce("text", F.lit(""))
    chars = F.length(text).cast("long") + 1
    sizes = {r.name: r.chars for r in docs.groupBy(name.alias("name")).agg(F.sum(chars).alias("chars")).collect()}
    if weights is None:
        target = {s: n**0.5 for s, n in sizes.items()}
    else:
        given = {"-" if s is None else f"+{s}": float(w) for s, w in weights.items()}
        target = {s: max(0.0, given.get(s, 0.0)) for s in sizes}
    blocks = {s: -(-n // block_chars) for s, n in sizes.items()}
    weighed = phases({s: n for s, n in blocks.items() if target[s] > 0}, target)
    start = sum(n for s, n in blocks.items() if target[s] > 0)
    for s, parts in phases({s: n for s, n in blocks.items() if target[s] == 0}, blocks).items():
        weighed[s] = [(a, b, base + start, *rest) for a, b, base, *rest in parts]
    schema = T.StructType.fromDDL(f"mix_name string, mix_phases {_PHASE}")
    schedule = spark.createDataFrame(list(weighed.items()), schema)
    buckets = spark.createDataFrame([(s, -(-n // BUCKET_BLOCKS)) for s, n in blocks.items()], "mix_name string, mix_buckets long")

    row = F.struct(*(docs[f"`{c}`"] for c in columns)).alias("mix_row")
    order = ("mix_hash", "mix_id", "mix_text")
    dealt = (
        docs.select(
            row, name.alias("mix_name"), F.col(id_col).alias("mix_id"), chars.alias("mix_chars"),
            F.xxhash64(id_col).alias("mix_hash"), F.xxhash64(text).alias("mix_text"),
        )
        .join(F.broadcast(buckets), "mix_name")  # one row for each source
        .withColumn("mix_bucket", F.pmod("mix_hash", "mix_buckets"))
    )
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("mix_chars").over(earlier.partitionBy("mix_name").orderBy("mix_bucket")), F.lit(0))
    totals = dealt.groupBy("mix_name", "mix_bucket").agg(F.sum("mix_chars").alias("mix_chars"))
    starts = totals.select("mix_name", "mix_bucket", before.alias("mix_start"))
    within = F.coalesce(F.sum("mix_chars").over(earlier.partitionBy("mix_name", "mix_bucket").orderBy(*order)), F.lit(0))
    placed = (
        dealt.join(starts, ["mix_name", "mix_bucket"])
        .withColumn("mix_within", within)
        .withColumn("mix_block", F.expr(f"(mix_start + mix_within) div {block_chars}"))
        .join(F.broadcast(schedule), "mix_name")
        .withColumn("mix_phase", F.expr("filter(mix_phases, p -> mix_block >= p.first AND mix_block < p.until)[0]"))
        .withColumn("mix_at", F.expr("mix_block - mix_phase.first"))
    )
    start_of_period = "mix_phase.base + mix_at div mix_phase.quota * mix_phase.period"
    return placed.select(
        "mix_row",
        "mix_id",
        "mix_block",
        F.expr(f"{start_of_period} + mix_phase.slots[int(mix_at % mix_phase.quota)]").alias("mix_slot"),
        F.expr("mix_phase.base + mix_at * mix_phase.period div mix_phase.quota").alias("mix_release"),
        F.expr(
            "mix_phase.base + ((mix_at + 1) * mix_phase.period + mix_phase.quota - 1) div mix_phase.quota"
        ).alias("mix_deadline"),
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_chars: int = BLOCK_CHARS,
    id_col: str = "doc_id",
) -> DataFrame:
    """For every row of ``docs``: ``doc_id, source, block, slot, release, deadline``.

    Ordered by ``slot``, the sources follow ``weights``; by default a source weighs the
    square root of its characters, so that small sources come up more often than by
    size. A source missing from ``weights`` has weight 0 and comes last. NULL is a source of its
    own. Blocks hold ``block_chars`` characters, so every source is within a block of its share
    of the text, too, but for documents longer than that: those take up several blocks, and
    stand in the first. Rows that repeat an id follow each other.
    """
    return _place(spark, docs, weights, block_chars, id_col, ["source"]).select(
        F.col("mix_id").alias("doc_id"),
        F.col("mix_row.source").alias("source"),
        *(F.col(f"mix_{c}").alias(c) for c in ("block", "slot", "release", "deadline")),
    )


def in_mixed_order(
    spark: SparkSession,
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_chars: int = BLOCK_CHARS,
    id_col: str = "doc_id",
) -> DataFrame:
    """``docs`` with its own columns, sorted so that each partition is a stretch of the mix of :func:`mix_sources`.

    Once written, the order is that of the files and their rows; :func:`in_stored_order` reads it back.
    """
    placed = _place(spark, docs, weights, block_chars, id_col, docs.columns)
    return placed.repartitionByRange("mix_slot", "mix_id").sortWithinPartitions("mix_slot", "mix_id").select("mix_row.*")


def in_stored_order(docs: DataFrame) -> DataFrame:
    """The rows of Parquet files in the order in which one job wrote them, each partition a stretch of it.

    A plain scan reads large files first and small ones together, so its partitions follow no order.
    """
    # File numbers are padded to five digits only, so a longer name has a higher number.
    order = [F.length("_metadata.file_name"), F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    keys = [f"stored_{n}" for n in range(len(order))]
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("stored_row")
    placed = docs.select(row, *(column.alias(key) for column, key in zip(order, keys)))
    return placed.repartitionByRange(*keys).sortWithinPartitions(*keys).select("stored_row.*")
