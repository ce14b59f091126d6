"""Counts against a plain count, and thresholds that follow the group."""

from __future__ import annotations

import random
import re
from collections import Counter

from cardwatch.llm.adaptive_rules import judge_documents, measure_documents, repeated_words
from tests.llm.rows import ODD, documents, words

SCHEMA = "doc_id long, text string, lang string, source string"


def _repeated(found, window=8):
    runs = [tuple(found[i : i + window]) for i in range(len(found) - window + 1)]
    times = Counter(runs)
    return len({i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(window)})


def _counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), _repeated(found)


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = ODD + [(20 + i, " ".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(60)]
    texts += [(100, "x #1\n\n \nx #1\nx #1 \r\ny|<a>\x85\x1c z\nx #1"), (101, f"{words(0, 30)}\n{words(5, 12)} {words(0, 8)}")]
    rows = measure_documents(documents(spark, texts)).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == Counter((i, *_counts(t)) for i, t in texts)
    assert all(r.base_failed == (r.n_words < 20 or 10 * r.n_repeat_words > 3 * r.n_words) for r in rows)


def test_overlapping_runs_count_each_word_once():
    found = [b"a"] * 12
    assert repeated_words(found) == 12
    assert repeated_words(found[:8]) == 0


def _texts(rng, n, symbol_share):
    for _ in range(n):
        yield " ".join(rng.choice(("the", "river", "house", "green", "walks")) + str(rng.randrange(999)) + "#" * (rng.random() < symbol_share) for _ in range(60))


def test_each_source_sets_its_own_thresholds(spark):
    rng = random.Random(7)
    rows = [(t, "en", "forum") for t in _texts(rng, 400, 0.5)] + [(t, "en", "books") for t in _texts(rng, 400, 0.0)]
    rows += [(t, "en", "books") for t in _texts(rng, 5, 0.5)]  # out of place there
    rows += [(t, None, None) for t in _texts(rng, 3, 0.5)]  # too few to judge by
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA).repartition(6)
    got = {r.doc_id: r for r in judge_documents(docs, min_documents=100).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].kept for i in range(800)) >= 798
    assert all(not got[i].kept and got[i].outside == "symbols" for i in range(800, 805))
    assert {got[i].judged_by for i in (0, 400)} == {"source"} and got[805].judged_by == "corpus"


def test_odd_and_empty_tables(spark):
    judged = judge_documents(documents(spark, ODD)).collect()
    assert len(judged) == len(ODD)
    assert {r.doc_id for r in judged if r.kept} == {9}
    assert judge_documents(documents(spark, [])).count() == 0
    assert judge_documents(documents(spark, [(1, "short"), (2, None)])).where("kept").count() == 0
