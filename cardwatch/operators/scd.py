"""Type-1 slowly changing dimensions: change detection, upsert, deletes and the whole sync.

One generic set of operators serves the four dimensions; a
:class:`~cardwatch.schemas.DimensionSpec` names the key, the tracked columns
and the source column names.

Semantics:

* an increment row whose key is NULL or repeated within the increment is
  rejected and changes nothing;
* a key absent from the target is inserted; a row whose tracked columns differ
  (NULL equal only to NULL, text compared exactly) replaces the target row,
  audit columns included; a row differing only in audit columns is ignored;
* target keys absent from the whole source are deleted; nothing cascades.

:func:`merge` does all of this in one pass; the other functions are its steps on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import change_dt, differs
from cardwatch.schemas import DimensionSpec


def conform(source: DataFrame, spec: DimensionSpec, empty_as_null: bool = False) -> DataFrame:
    """Source columns bound to the warehouse names, in the warehouse order.

    With ``empty_as_null``, empty text becomes NULL (a relational source that
    stores '' as NULL would hand over the same values).
    """
    cols = []
    for name in spec.columns:
        c = F.col(spec.source_name(name))
        if empty_as_null and dict(source.dtypes)[spec.source_name(name)] == "string":
            c = F.nullif(c, F.lit(""))
        cols.append(c.alias(name))
    return source.select(*cols)


def key_problems(increment: DataFrame, key: str) -> DataFrame:
    """Keys of the increment that are NULL or repeated, with their row counts (NULL is one key)."""
    counts = increment.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col(key).isNull() | (F.col("n_rows") > 1))


def split_increment(increment: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of an increment: rejected rows have a NULL or repeated key.

    The repeated keys are found by an aggregation that combines counts before
    the shuffle, so a key repeated many times costs one row per partition.
    """
    bad = key_problems(increment, key).filter(F.col(key).isNotNull()).select(key)
    accepted = increment.filter(F.col(key).isNotNull()).join(bad, key, "left_anti")
    rejected = increment.filter(F.col(key).isNull()).unionByName(increment.join(bad, key, "left_semi"))
    return accepted, rejected


def detect_changes(increment: DataFrame, target: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Increment rows that are inserts or real updates, with ``change`` = 'insert' or 'update'."""
    k = spec.key
    t = target.select(k, *spec.tracked).alias("t")
    s = increment.alias("s")
    joined = s.join(t, F.col(f"s.{k}") == F.col(f"t.{k}"), "left")
    change = F.when(F.col(f"t.{k}").isNull(), F.lit("insert")).when(
        differs("s", "t", spec.tracked), F.lit("update")
    )
    return joined.select("s.*", change.alias("change")).filter(F.col("change").isNotNull())


def upsert(target: DataFrame, changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The target with inserts added and updated rows replaced; every other row untouched."""
    cols = list(spec.columns)
    kept = target.join(changes.select(spec.key), spec.key, "left_anti")
    return kept.select(*cols).unionByName(changes.select(*cols))


def detect_deletes(target: DataFrame, live_keys: DataFrame, key: str) -> DataFrame:
    """Target keys absent from the live source keys."""
    return target.select(key).join(live_keys.select(key), key, "left_anti")


def apply_deletes(target: DataFrame, live_keys: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is still live, unchanged; the rest are removed."""
    return target.join(live_keys.select(key).distinct(), key, "left_semi")


def merge(target: DataFrame, source: DataFrame, changed: Column, spec: DimensionSpec) -> DataFrame:
    """The whole sync in one pass: ``row, accepted_dt, n_rejected, altered`` for every key of ``target`` or ``source``.

    ``source`` has the warehouse's columns, and ``changed`` tells which of its rows are in
    the increment. ``row`` is the dimension's row after the sync (NULL: none),
    ``accepted_dt`` the audit time of an accepted increment row, ``n_rejected`` the
    number of increment rows rejected because the key is NULL or repeated, and ``altered``
    whether the sync inserts, updates or deletes the key's row.

    The source is grouped by key and joined with the target once. Each of both is read
    and shuffled a single time.
    """
    row = F.struct(*spec.columns)
    by_key = source.groupBy(F.col(spec.key).alias("key")).agg(
        F.count_if(changed).alias("n_changed"), F.first(F.when(changed, row), ignorenulls=True).alias("s")
    )
    held = target.select(F.col(spec.key).alias("held_key"), row.alias("t"))
    live = F.col("key").isNotNull()
    accepted = live & (F.col("n_changed") == 1)
    taken = accepted & (F.col("held_key").isNull() | differs("s", "t", spec.tracked))
    return by_key.join(held, F.col("key") == F.col("held_key"), "full").select(
        F.when(live, F.when(taken, F.col("s")).otherwise(F.col("t"))).alias("row"),
        F.when(accepted, change_dt("s.update_dt", "s.create_dt")).alias("accepted_dt"),
        F.when(accepted, 0).otherwise(F.coalesce("n_changed", F.lit(0))).alias("n_rejected"),
        F.when(live, taken).otherwise(F.col("t").isNotNull()).alias("altered"),
    )


def merged_dimension(merged: DataFrame) -> DataFrame:
    """The dimension after the sync, from the result of :func:`merge`."""
    return merged.filter("row IS NOT NULL").select("row.*")


def disagreements(dimension: DataFrame, source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keys where a dimension and its source disagree: 'missing', 'extra' or 'differs' (audit columns ignored)."""
    k = spec.key
    d = dimension.select(k, *spec.tracked, F.lit(True).alias("_in_d")).alias("d")
    s = source.select(k, *spec.tracked, F.lit(True).alias("_in_s")).alias("s")
    joined = s.join(d, F.col(f"s.{k}").eqNullSafe(F.col(f"d.{k}")), "full_outer")
    in_s, in_d = F.col("_in_s").isNotNull(), F.col("_in_d").isNotNull()
    issue = (
        F.when(in_s & ~in_d, F.lit("missing"))
        .when(in_d & ~in_s, F.lit("extra"))
        .when(differs("s", "d", spec.tracked), F.lit("differs"))
    )
    flagged = joined.select(F.coalesce(F.col(f"s.{k}"), F.col(f"d.{k}")).alias("key_value"), issue.alias("issue"))
    # A key can meet several source rows; its issue is the first by severity.
    rank = F.when(F.col("issue") == "missing", 1).when(F.col("issue") == "extra", 2).otherwise(3)
    return (
        flagged.filter(F.col("issue").isNotNull())
        .groupBy("key_value")
        .agg(F.min(F.struct(rank.alias("r"), F.col("issue").alias("issue"))).alias("m"))
        .select(F.lit(spec.table_name).alias("table_name"), "key_value", F.col("m.issue").alias("issue"))
    )
