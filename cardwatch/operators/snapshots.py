"""Terminals feed: each daily workbook is a full snapshot of the terminal network.

A snapshot row becomes a dimension row stamped with its file's date as
``create_dt`` and a NULL ``update_dt``. Only the newest snapshot matters to a
type-1 dimension; older pending snapshots are superseded, never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import file_date
from cardwatch.operators.joins import skew_safe_join


def stamp_snapshot(files: DataFrame) -> DataFrame:
    """Every snapshot row with create_dt = its file's date and update_dt NULL."""
    return files.withColumns(
        {"create_dt": file_date("file_name"), "update_dt": F.lit(None).cast("timestamp_ntz")}
    )


def newest_file_date(files: DataFrame) -> DataFrame:
    """One row, one column ``file_dt``: the latest file date, compared as dates (NULL with no file)."""
    return files.select(file_date("file_name").alias("file_dt")).agg(F.max("file_dt").alias("file_dt"))


def latest_snapshot(files: DataFrame) -> DataFrame:
    """The rows of the newest snapshot file, columns as stored, repeats kept.

    The newest date is one value, so the semi-join below is a broadcast of one
    row and the snapshot rows are never shuffled.
    """
    newest = newest_file_date(files)
    dated = files.withColumn("_file_dt", file_date("file_name"))
    return dated.join(F.broadcast(newest), dated["_file_dt"] == newest["file_dt"], "left_semi").drop("_file_dt")


def _version(values: list[str]):
    """The tracked values as a struct with no NULL inside, so min, max and equality are NULL-safe."""
    return F.struct(*[F.struct(F.col(v).isNull(), F.coalesce(F.col(v), F.lit(""))) for v in values])


def snapshot_changes(files: DataFrame, start: DataFrame) -> DataFrame:
    """Per snapshot file: terminals added, removed and changed since the previous snapshot.

    The first file is compared with ``start`` (the warehouse dimension). A
    terminal repeated within a file counts once, as changed when any of its rows
    differs from any row of the previous file: that is, when the two files hold
    more than one distinct version of it between them, which the smallest and
    largest version decide. Consecutive snapshots are paired by a join on
    (date, terminal_id), so the work spreads over terminals; only the list of
    file dates, one row per file, is ordered in one place.
    """
    key = "terminal_id"
    vals = ["terminal_type", "terminal_city", "terminal_address"]
    snaps = files.select(file_date("file_name").alias("file_dt"), key, _version(vals).alias("v"))
    start_rows = start.select(F.lit(None).cast("timestamp_ntz").alias("file_dt"), key, _version(vals).alias("v"))
    versions = (
        snaps.unionByName(start_rows)
        .filter(F.col(key).isNotNull())
        .groupBy("file_dt", key)
        .agg(F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    )
    dates = snaps.select("file_dt").distinct()
    order = Window.orderBy("file_dt")
    prev_of = dates.select("file_dt", F.lag("file_dt").over(order).alias("prev_file_dt"))
    next_of = prev_of.select(F.col("prev_file_dt").alias("from_dt"), F.col("file_dt").alias("next_dt"))

    cur = versions.filter(F.col("file_dt").isNotNull()).alias("c")
    prev = versions.join(F.broadcast(next_of), versions["file_dt"].eqNullSafe(next_of["from_dt"])).alias("p")
    paired = cur.join(
        prev,
        (F.col("c.file_dt") == F.col("p.next_dt")) & (F.col(f"c.{key}") == F.col(f"p.{key}")),
        "full_outer",
    )
    in_cur, in_prev = F.col(f"c.{key}").isNotNull(), F.col(f"p.{key}").isNotNull()
    changed = F.least(F.col("c.vmin"), F.col("p.vmin")) != F.greatest(F.col("c.vmax"), F.col("p.vmax"))
    counts = (
        paired.select(
            F.coalesce(F.col("c.file_dt"), F.col("p.next_dt")).alias("file_dt"),
            (in_cur & ~in_prev).alias("added"),
            (in_prev & ~in_cur).alias("removed"),
            (in_cur & in_prev & changed).alias("changed"),
        )
        .groupBy("file_dt")
        .agg(
            F.count(F.when(F.col("added"), 1)).alias("n_added"),
            F.count(F.when(F.col("removed"), 1)).alias("n_removed"),
            F.count(F.when(F.col("changed"), 1)).alias("n_changed"),
        )
    )
    return (
        prev_of.join(counts, "file_dt", "left")
        .select(
            "file_dt",
            "prev_file_dt",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_added", "n_removed", "n_changed")],
        )
    )


def terminal_versions(files: DataFrame, start: DataFrame) -> DataFrame:
    """Every version of each terminal: ``terminal_id, version``, its values, ``valid_from, valid_to`` (NULL while open).

    ``start`` opens the first versions. Then each snapshot, by its date, ends the versions
    of terminals that it lacks or gives other values (NULL equals only NULL), and opens
    new ones. A terminal repeated within a snapshot stays as it was; NULL ids are ignored.
    """
    values = ("terminal_type", "terminal_city", "terminal_address")
    state = F.struct(F.lit(True).alias("present"), *values)
    stamped = files.select("terminal_id", *values, file_date("file_name").alias("day"))
    days = [r.day for r in stamped.select("day").distinct().orderBy("day").collect()]  # one for each file
    found = stamped.filter("terminal_id IS NOT NULL").groupBy("terminal_id", "day").agg(
        F.count("*").alias("n"), F.first(state).alias("state")
    )
    first = start.filter("terminal_id IS NOT NULL").select(
        "terminal_id", F.lit(0).alias("step"), F.col("create_dt").alias("day"), state.alias("state")
    )
    dates = F.array(*(F.lit(d).cast("timestamp_ntz") for d in days)).cast("array<timestamp_ntz>")
    ids = found.select("terminal_id").union(first.select("terminal_id")).distinct()
    grid = ids.select("terminal_id", F.posexplode(dates).alias("step", "day")).withColumn("step", F.col("step") + 1)
    absent = F.struct(F.lit(False).alias("present"), *(F.lit(None).cast("string").alias(v) for v in values))
    # NULL stands for "as before".
    told = F.when(F.col("n").isNull(), absent).when(F.col("n") == 1, F.col("state"))
    steps = grid.join(found, ["terminal_id", "day"], "left").select("terminal_id", "step", "day", told.alias("state")).unionByName(first)

    order = Window.partitionBy("terminal_id").orderBy("step")
    filled = steps.withColumn("state", F.coalesce(F.last("state", ignorenulls=True).over(order), absent))
    changed = filled.withColumn("before", F.coalesce(F.lag("state").over(order), absent)).filter(~F.col("state").eqNullSafe(F.col("before")))
    spans = changed.withColumn("valid_to", F.lead("day").over(order)).filter("state.present")
    return spans.select(
        "terminal_id",
        F.row_number().over(order).cast("long").alias("version"),
        *(F.col(f"state.{v}").alias(v) for v in values),
        F.col("day").alias("valid_from"),
        "valid_to",
    )


def terminals_at_payment(payments: DataFrame, versions: DataFrame) -> DataFrame:
    """Each payment with the version of its terminal that was valid then: ``trans_id, trans_date, terminal, version, terminal_city, terminal_address``.

    ``versions`` are those of :func:`terminal_versions`. A version is valid from its first
    moment until just before its last. Where none is, the last three are NULL.
    """
    paid = payments.select("trans_id", "trans_date", "terminal")
    then = (F.col("valid_from") <= F.col("trans_date")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("trans_date")))
    found = skew_safe_join(paid, versions, "terminal", "terminal_id", "left", then)
    return found.select("trans_id", "trans_date", "terminal", F.col("version").cast("long").alias("version"), "terminal_city", "terminal_address")
