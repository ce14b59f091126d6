"""Append-only Parquet storage made visible by commit records.

Every write goes to a fresh *attempt* folder that no reader looks at until a
commit record naming it is written, and the commit record is written last. A
job that stops part-way leaves an attempt nobody reads; running it again writes
a new attempt and commits that. Nothing is overwritten or deleted, so an
executor or driver lost at any moment can never leave a table half-replaced,
and a rerun can never double a row.

The commit log is itself a Parquet table with one folder per commit, each
written as a single file (one rename at job commit).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)

ROWS = "rows"  # the item under which a table of its own records its batches
CLEARED = "cleared"  # the item of a commit before which nothing counts any more

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 100


def new_attempt(seq: int) -> str:
    """An attempt id: the sequence number it is meant to commit as, plus a unique suffix."""
    return f"r{seq:06d}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_parquet(
    spark: SparkSession, path: str, schema: T.StructType | None = None, recursive: bool = False
) -> DataFrame | None:
    """The Parquet data under ``path``, or None when nothing was ever written there.

    ``recursive`` reads every file below ``path`` without partition discovery.
    """
    if not path_exists(spark, path):
        return None
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_attempt(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame to a fresh folder; an existing folder is an error, never replaced.

    A task keeps a file open for each partition that it meets. Otherwise Spark would sort
    all its rows by partition first, in memory or on disk. Beyond ``OPEN_FILES`` partitions
    it still does that with the remaining rows. The setting stays on in the session, since
    writes run side by side; a number that the session already has is kept.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        conf = df.sparkSession.conf
        if conf.get(OPEN_FILES_CONF) == "0":
            conf.set(OPEN_FILES_CONF, str(OPEN_FILES))
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class CommitLog:
    """Commit records: (seq, attempt, item, batch) rows, one folder per commit.

    ``item`` names what was committed (a table, a feed) and ``batch`` a batch
    of it (a file name) where that matters; each commit also carries a row
    with both NULL so commits without batches are recorded too.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._rows: list | None = None

    def _read(self) -> list:
        """The log's rows. The log holds one row per commit and per committed file, a few
        thousand rows a year, so it is read once into memory; commits made through this
        object are added there."""
        if self._rows is None:
            df = read_parquet(self.spark, self.path, LOG_SCHEMA, recursive=True)
            self._rows = [] if df is None else [tuple(r) for r in df.collect()]
        return self._rows

    def entries(self) -> DataFrame:
        return self.spark.createDataFrame(self._read(), LOG_SCHEMA)

    def _current(self, after: int | None = None, upto: int | None = None) -> list:
        """The log's rows since everything was last cleared, of commits after one and up to another."""
        cleared = max((seq for seq, _, item, _ in self._read() if item == CLEARED), default=-1)
        first = cleared if after is None else max(cleared, after + 1)
        return [r for r in self._read() if first <= r[0] and (upto is None or r[0] <= upto)]

    def commits(self) -> list[tuple[int, str]]:
        """(seq, attempt) of every commit that counts, in order."""
        return sorted({(seq, attempt) for seq, attempt, _, _ in self._current()})

    def last(self) -> tuple[int, str | None]:
        commits = self.commits()
        return commits[-1] if commits else (-1, None)

    def last_with(self, item: str, upto: int | None = None) -> tuple[int, str] | None:
        """(seq, attempt) of the latest commit (up to one) that recorded ``item``, None if none did."""
        return max(((seq, attempt) for seq, attempt, it, batch in self._current(upto=upto) if it == item and batch is None), default=None)

    def commit(self, seq: int, attempt: str, batches: Iterable[tuple[str, str]] = (), items: Iterable[str] = ()) -> None:
        """Record the attempt as committed, with its (item, batch) pairs."""
        known = self._read()
        rows = [(seq, attempt, None, None), *((seq, attempt, i, None) for i in items), *((seq, attempt, *b) for b in batches)]
        write_attempt(self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1), f"{self.path}/c{seq:06d}-{attempt}")
        self._rows = known + rows

    def attempts_of(self, item: str, after: int | None = None, upto: int | None = None) -> dict[str, list[str]]:
        """The batches of ``item`` by attempt, in the order of their commits; of commits after one and up to another."""
        found: dict[str, list[str]] = {}
        for _, attempt, of, batch in sorted(self._current(after, upto), key=lambda r: r[0]):
            if batch is not None and of == item:
                found.setdefault(attempt, []).append(batch)
        return found

    def batches(self, item: str) -> set[str]:
        """Every committed batch of ``item``."""
        return {batch for batches in self.attempts_of(item).values() for batch in batches}


class StagingTable:
    """A staging table whose contents are replaced as a whole on every write.

    Each write lands in its own attempt folder and becomes the contents only
    once committed, so a reader sees exactly one increment, never a mix of two.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = CommitLog(spark, f"{self.path}/_commits")

    def replace(self, df: DataFrame) -> str:
        seq, _ = self.log.last()
        attempt = new_attempt(seq + 1)
        write_attempt(df, f"{self.path}/data/attempt={attempt}")
        self.log.commit(seq + 1, attempt)
        return attempt

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        _, attempt = self.log.last()
        if attempt is None:
            return None
        return self.spark.read.parquet(f"{self.path}/data/attempt={attempt}")


class BatchedTable:
    """An append-only fact table written in batches (one batch per source file).

    Appending a batch that is already there replaces it: readers see, for each
    batch, only the rows of its latest committed attempt. The data is
    partitioned by attempt and by a business date, so readers prune by both, and
    by ``kind_col`` first if the schema has one.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType,
        batch_col: str = "file_name", date_col: str = "file_dt", kind_col: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.batch_col = batch_col
        self.date_col = date_col
        self.partition_cols = (kind_col, date_col) if kind_col else (date_col,)
        self.log = CommitLog(spark, f"{self.path}/_commits")

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def write(self, df: DataFrame, attempt: str) -> None:
        """Write rows (with ``date_col``) under an attempt; invisible until committed."""
        write_attempt(df, f"{self.data_path}/attempt={attempt}", self.partition_cols)

    def append(self, df: DataFrame, batches: list[str] | None = None) -> str:
        """Write and commit the batches in ``df`` (a batch written before is replaced).

        ``batches`` names them when the caller knows them, which saves a pass over ``df``.
        """
        seq, _ = self.log.last()
        attempt = new_attempt(seq + 1)
        self.write(df, attempt)
        if batches is None:
            batches = [r[0] for r in df.select(self.batch_col).distinct().collect()]
        self.log.commit(seq + 1, attempt, [(ROWS, b) for b in batches])
        return attempt

    def read_visible(self, attempts: dict[str, list[str]]) -> DataFrame:
        """Rows of the batches of ``attempts``; of a batch in several attempts, those of the last one.

        Attempts are partitions, so the scan is pruned by their names. Batches are only
        compared in attempts of which a later one replaced something.
        """
        full_schema = T.StructType(
            list(self.schema.fields) + [T.StructField("attempt", T.StringType()), T.StructField(self.date_col, T.DateType())]
        )
        df = read_parquet(self.spark, self.data_path, full_schema)
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        latest = {batch: attempt for attempt, batches in attempts.items() for batch in batches}
        visible = df.filter(F.col("attempt").isin(sorted(set(latest.values()))))
        for attempt, batches in attempts.items():
            if replaced := [b for b in batches if latest[b] != attempt]:
                visible = visible.filter((F.col("attempt") != attempt) | ~F.col(self.batch_col).isin(replaced))
        return visible.select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        return self.read_visible(self.log.attempts_of(ROWS))
