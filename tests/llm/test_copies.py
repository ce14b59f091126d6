"""Exact and near copies against brute force."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from cardwatch.llm import exact_copies, near_copies
from cardwatch.operators.components import connected_components
from tests.llm.rows import ODD, documents, words


def _same(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies_match_brute_force(spark):
    texts = ODD + [(100 + i, f"common  text {i % 3}") for i in range(90)]
    groups = {}
    for i, t in texts:
        groups.setdefault(_same(t), []).append(i)
    want = []
    for i, t in texts:
        ids = [x for x in groups[_same(t)] if x is not None]
        keep = min(ids) if ids else None
        want.append((i, keep, len(groups[_same(t)]), i == keep, sha256(_same(t).encode()).hexdigest()))
    got = [tuple(r) for r in exact_copies.find_exact_copies(documents(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_dropping_exact_copies_keeps_other_rows_and_columns(spark):
    docs = documents(spark, [(1, "a"), (2, "a"), (2, "b"), (None, "a"), (None, "c")])
    left = exact_copies.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == [(1, "a"), (2, "b"), (None, "c")]


def test_texts_beyond_the_memory_budget_are_spilled_and_merged():
    rng = random.Random(5)
    records = [(rng.getrandbits(64), f"text {i}", i, 1) for i in range(3000)]
    records += [(code, text, i + 5000, 2) for code, text, i, _ in records]
    found = sorted(exact_copies.group_texts(records, memory_bytes=20_000), key=lambda r: r[2])
    assert [(r[1], r[2], r[3]) for r in found] == [(f"text {i}", i, 3) for i in range(3000)]


def test_texts_with_one_hash_are_told_apart():
    found = list(exact_copies.group_texts([(7, f"text {i % 50}", i, 1) for i in range(500)], memory_bytes=1000))
    assert sorted((r[2], r[3]) for r in found) == [(i, 10) for i in range(50)]


def _edited(rng, text, n):
    out = text.split(" ")
    for at in rng.sample(range(len(out)), n):
        out[at] = f"e{rng.random()}"
    return " ".join(out)


def _set(text):
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize("block", [near_copies.BLOCK_SHINGLES, 400])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)  # small blocks: groups are compared piece by piece
    rng = random.Random(3)
    texts = [x for x in ODD if x[0] is not None]
    for base in range(6):
        text = words(1000 * base, 150)
        texts += [(100 * base + 20 + k, _edited(rng, text, rng.randrange(6))) for k in range(12)]
    texts += [(900, "Three Short words"), (901, "three short  WORDS"), (902, "three short")]
    sets = {i: _set(t) for i, t in texts}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] < root[b]:
                    root[b], changed = root[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.find_near_copies(documents(spark, texts)).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_signatures_that_differ_in_few_symbols_share_a_key(monkeypatch):
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(1 << 63, size=200, dtype=np.uint64)) for _ in range(2)]
    a = near_copies.signature_keys(sets[0])
    assert len(a) == near_copies.SYMBOLS and len(set(a.tolist())) == near_copies.SYMBOLS
    assert not set(a.tolist()) & set(near_copies.signature_keys(sets[1]).tolist())
    assert set(a.tolist()) & set(near_copies.signature_keys(sets[0][5:]).tolist())


def test_rows_without_id_are_linked_with_nothing(spark):
    docs = documents(spark, [(None, words(0, 20)), (3, words(0, 20)), (4, words(0, 20))])
    got = {(r.doc_id, r.component_id, r.kept) for r in near_copies.find_near_copies(docs).collect()}
    assert got == {(None, None, True), (3, 3, True), (4, 3, False)}
    assert near_copies.drop_near_copies(docs).count() == 2


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert exact_copies.find_exact_copies(docs).count() == 0
    assert near_copies.find_near_copies(docs).count() == 0
