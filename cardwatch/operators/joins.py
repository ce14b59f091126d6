"""Joins of the transaction fact with a dimension-sized side, safe against heavy keys.

Card and terminal use is skewed: one corporate card can make a large share of
all transactions. A plain shuffle join sends every row of that card to one
task. :func:`skew_safe_join` spreads the rows of each heavy key over as many
tasks as their number needs, by salting, in the same join that handles the
other keys: the big side is read and shuffled once. The result is the same
multiset as the plain join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one key that a task of the join can take.
ROWS_PER_TASK = 2_000_000


def heavy_keys(counts: DataFrame, key: str, count_col: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with more rows than one task takes, and the tasks that they need: ``heavy_key, salts``.

    ``counts`` has one row per key. There can't be more heavy keys than the total
    number of rows divided by ``rows_per_task``, so the result is small beside the
    rows themselves, and small enough to be broadcast.
    """
    heavy = counts.filter(F.col(key).isNotNull() & (F.col(count_col) > rows_per_task))
    return heavy.select(F.col(key).alias("heavy_key"), F.ceil(F.col(count_col) / rows_per_task).alias("salts"))


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    condition: Column | None = None,
    heavy: DataFrame | None = None,
) -> DataFrame:
    """``big`` joined to ``small`` on ``big_key == small_key`` (and ``condition``, if given).

    ``how`` is inner, left, left_semi or left_anti, with ``big`` on the left.
    Columns are referred to by name, so the two sides must not share column
    names other than those the caller resolves in ``condition``. ``heavy``, from
    :func:`heavy_keys`, is computed when not given.

    The join key is extended by a salt. A big-side row of a heavy key gets one of
    the key's salts from a hash of its own values (so a recomputed task salts it the
    same way), any other row gets 0. A small-side row is copied once per salt of its
    key. Each big-side row therefore meets every small-side row of its key exactly once.
    """
    if heavy is None:
        heavy = heavy_keys(big.groupBy(big_key).count(), big_key, "count")
    heavy = F.broadcast(heavy)
    salts = F.coalesce("salts", F.lit(1))
    row_hash = F.xxhash64(*big.columns)
    salted_big = big.join(heavy, F.col(big_key) == F.col("heavy_key"), "left").select(
        *big.columns, F.when(F.col("salts") > 1, F.pmod(row_hash, "salts")).otherwise(F.lit(0)).alias("_salt")
    )
    salted_small = small.join(heavy, F.col(small_key) == F.col("heavy_key"), "left").select(
        *small.columns, F.explode(F.sequence(F.lit(0).cast("long"), salts - 1)).alias("_small_salt")
    )
    on = (F.col(big_key) == F.col(small_key)) & (F.col("_salt") == F.col("_small_salt"))
    if condition is not None:
        on = on & condition
    return salted_big.join(salted_small, on, how).drop("_salt", "_small_salt")
