"""Quality rules whose thresholds come from the documents' own language and source.

A share of symbols that is normal in one source marks junk in another, so no cutoff is
fixed. Each language and source summarises its documents in quantile sketches. Sketches
merge: a source with few documents is judged by all those of its language, and a
language with few by the whole corpus. A document is dropped when one of its measures
lies far outside what its group usually shows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import Rows, map_rows
from cardwatch.session import work_root

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
WINDOW = 8  # words

# How far from the group's median a measure may lie, in spreads. A group's spread is the distance between
# its median and its quantile at TAIL or 1 - TAIL, whichever is nearer: junk stretches one side, seldom both.
REACH = 6.0
TAIL = 0.1
MIN_DOCUMENTS = 200  # a group with fewer is judged by a larger one
SKETCH_SIZE = 400  # ranks are right to within about 0.7 %

# Each measure with the least spread that a group is credited with, so that a group of like texts tolerates others.
MEASURES = {"word_length": 0.25, "symbols": 0.02, "repeated_lines": 0.06, "repeated_words": 0.04}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many of ``words`` lie in a run of ``window`` words (a power of two) that occurs twice or more."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    length = 1
    while length < window:  # number the runs of twice the length by the pairs of runs that they consist of
        pairs = runs[:-length] * len(words) + runs[length:]
        runs = np.unique(pairs, return_inverse=True)[1]
        length *= 2
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    ends = np.minimum(starts + window, np.append(starts[1:], len(words)))
    return int((ends - starts).sum())


def _measure(rows: Rows) -> Iterator[tuple]:
    for doc_id, lang, source, text in rows:
        text = text or ""
        words = text.encode().split()  # bytes split at ASCII white space only
        lines = [line for line in text.split("\n") if line.strip(WHITE)]
        word_chars = len(text) - sum(map(text.count, WHITE))
        n_symbols = sum(map(text.count, SYMBOLS))
        yield doc_id, lang, source, len(words), word_chars, n_symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines)


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts on every whole text of ``docs``, and ``base_failed``: under 20 words, or over 30 % of them in repeated runs of eight.

    Returns ``doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_lines, base_failed``. Words are divided by ASCII white space. Lines
    without a word don't count; a line that equals an earlier one is a duplicate.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), "lang", "source", F.col(text_col).alias("text"))
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return map_rows(own, _measure, f"doc_id long, lang string, source string, {counts}").withColumn("base_failed", failed)


def _shares() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def thresholds(measured: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The least and greatest value that each language and source allows: ``lang, source, judged_by, <measure>_low, <measure>_high``.

    Only documents that pass the base rules count. Rows are summarised before they are
    shuffled, so one huge source is no more work for a task than a small one.
    """
    shares = _shares()
    passed = measured.where(~F.col("base_failed"))
    own = passed.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(share, SKETCH_SIZE).alias(m) for m, share in shares.items())
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m, SKETCH_SIZE).alias(m) for m in shares)]
    by_language = own.groupBy("lang").agg(*merged)
    everything = own.agg(*merged).where("n > 0")  # a sketch of nothing has no quantiles
    level = F.when(F.col("own.n") >= min_documents, "source").when(F.col("wide.n") >= min_documents, "language").otherwise("corpus")
    groups = (
        measured.select("lang", "source").distinct().alias("g")
        .join(own.alias("own"), F.expr("g.lang <=> own.lang AND g.source <=> own.source"), "left")
        .join(by_language.alias("wide"), F.expr("g.lang <=> wide.lang"), "left")
        .join(F.broadcast(everything).alias("all"), F.lit(True), "left")  # one row
        .select("g.lang", "g.source", level.alias("judged_by"), *(
            F.when(level == "source", F.col(f"own.{m}")).when(level == "language", F.col(f"wide.{m}")).otherwise(F.col(f"all.{m}")).alias(m)
            for m in shares
        ))
    )
    bounds = []
    for m, least in MEASURES.items():
        low, middle, high = (F.kll_sketch_get_quantile_double(m, F.lit(rank)) for rank in (TAIL, 0.5, 1 - TAIL))
        reach = REACH * F.greatest(F.least(middle - low, high - middle), F.lit(least))
        bounds += [(middle - reach).alias(f"{m}_low"), (middle + reach).alias(f"{m}_high")]
    return groups.select("lang", "source", "judged_by", *bounds)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every row of ``docs`` with its counts, and whether it is ``kept``.

    Returns the columns of :func:`measure_documents` and ``judged_by`` (source, language
    or corpus), ``outside`` (the measures beyond their thresholds, comma-joined) and
    ``kept``. NULL and empty texts have no words and fail the base rules. Repeated rows
    are judged alike, each on its own. NULL languages and sources are groups like any
    other. A value on a threshold is allowed. If no document passes the base rules,
    there are no thresholds and nothing is kept. Sketches are random in their last
    digits, so a document right at a threshold may be judged differently in another run.
    """
    spark = docs.sparkSession
    stored = work_root(spark, "quality-rules")
    measure_documents(docs, id_col, text_col).write.parquet(f"{stored}/measured")
    measured = spark.read.parquet(f"{stored}/measured")
    # Stored, the thresholds have a known size: Spark broadcasts them if they are few, and all documents see the same ones.
    thresholds(measured, min_documents).write.parquet(f"{stored}/thresholds")
    limits = spark.read.parquet(f"{stored}/thresholds").withColumnsRenamed({"lang": "its_lang", "source": "its_source"})
    judged = measured.join(limits, F.expr("lang <=> its_lang AND source <=> its_source"), "left").drop("its_lang", "its_source")
    outside = F.concat_ws(",", *(
        F.when(~share.between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(m)) for m, share in _shares().items()
    ))
    return judged.select(
        *measured.columns, "judged_by", outside.alias("outside"), (~F.col("base_failed") & (outside == "")).alias("kept")
    )
