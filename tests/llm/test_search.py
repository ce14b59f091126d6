"""Lexical search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import lexical_search
from tests.llm.rows import ODD, documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _by_brute_force(docs, queries, size):
    split = [(i, _words(t)) for i, t in docs]
    split = [(i, w) for i, w in split if w]
    n_docs, n_words = len(split), sum(len(w) for _, w in split)
    holding = Counter(t for _, w in split for t in set(w))
    for item, text in queries:
        scores = []
        for i, own in split:
            counts, spread = Counter(own), 75 + 25 * len(own) * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * spread))
                for t in _words(text)
            )
            scores.append((-score, i is None, i or 0))
        for rank, (score, missing, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:size], 1):
            yield item, rank, None if missing else i, -score


QUERIES = [(1, "one THREE w5 w5"), (2, None), (3, "--"), (4, "é日本 日本 w29999"), (4, "one THREE w5 w5"), (None, "two"), (6, "nowhere")]


@pytest.mark.parametrize("shard_docs", [1, 5, 1000])
def test_ranks_match_brute_force(spark, monkeypatch, shard_docs):
    rng = random.Random(2)
    common = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(4000)]
    docs = ODD + [(20 + i, " ".join(rng.sample(common, rng.randrange(1, 60)))) for i in range(300)]
    docs += [(900 + i, "one three w5") for i in range(40)]
    queries = QUERIES + [(10 + i, " ".join(rng.sample(common, 12))) for i in range(20)]
    n_terms = len({w for _, t in queries for w in _words(t)})
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_docs * 4 * n_terms)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = [tuple(r) for r in lexical_search.rank_documents(documents(spark, docs), asked, size=7).collect()]
    assert Counter(got) == Counter(_by_brute_force(docs, queries, 7))


def test_queries_in_several_blocks(spark, monkeypatch):
    docs = [(i, words(i, 30)) for i in range(50)]
    queries = [(i, words(i, 5)) for i in range(0, 50, 9)]
    monkeypatch.setattr(lexical_search, "MAX_TERMS", 11)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = [tuple(r) for r in lexical_search.rank_documents(documents(spark, docs), asked, size=4).collect()]
    assert Counter(got) == Counter(_by_brute_force(docs, queries, 4))


def test_most_blocks_are_skipped():
    rng = np.random.default_rng(1)
    topic = np.repeat(np.arange(20), 100)
    impacts = np.zeros((2000, 200), np.int32)
    for doc in range(2000):
        impacts[doc, topic[doc] * 10 + rng.choice(10, 5, replace=False)] = rng.integers(500_000, 900_000, 5)
        impacts[doc, rng.integers(200, size=3)] = 100_000
    query = np.arange(40, 46), np.full(6, 3000)
    shard = lexical_search.Shard(list(range(2000)), impacts, lexical_search.words_together([query]))
    best = lexical_search.Best(10)
    scored = lexical_search.search_shard(shard, query, best)
    every = impacts[:, 40:46].astype(np.int64) @ query[1]
    assert best.scores.tolist() == sorted(every.tolist())[::-1][:10]
    assert scored < np.count_nonzero(every) / 2


@pytest.mark.parametrize("docs, queries", [([], QUERIES), (ODD, []), ([(1, None), (2, "?")], QUERIES)])
def test_nothing_to_find(spark, docs, queries):
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert lexical_search.rank_documents(documents(spark, docs), asked).count() == 0
