"""Small tables with what real ones also hold: NULLs, empty and long texts, repeated rows, clashing column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, code long, root string"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], parts: int = 3) -> DataFrame:
    """Documents whose extra columns have names that operators also use."""
    rows = [(i, t, "en", None if n % 4 == 0 else f"s{n % 3}", len(t or ""), n % 2 == 0, n, "x") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts) if rows else spark.createDataFrame([], SCHEMA)


def words(start: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


ODD = [
    (1, "One two three."), (2, None), (3, ""), (4, "  one\ttwo "), (5, " one two "), (5, " one two "), (None, "one two"),
    (None, None), (9, words(0, 30_000)), (10, "é" * 50 + "\n\n日本 語\x1c"), (11, "One two three."), (12, "<|endoftext|> x"),
]
