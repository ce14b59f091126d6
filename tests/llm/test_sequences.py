"""Packing, token matrices and the order of sources."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardwatch.llm import example_packing, source_mixing, token_ids, token_matrix
from tests.llm.rows import ODD, documents, words

TEXTS = [x for x in ODD if x[0] not in (5, None)] + [(100 + i, words(i, i * 13 % 900)) for i in range(80)]


def _ids(text):
    tokenizer = Tokenizer.from_file(token_ids.default_tokenizer())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_encoder_agrees_with_the_tokenizer():
    encoder = token_ids.WordEncoder(token_ids.read_tokenizer(None))
    odd = ["a<|endoftext|>b", "Ünïcödé ŒUVRE ΣΑΣ", "it's IT'S 12,5 _x_ ²³¼ ªº", "x\x1cy", "é tude z", "İstanbul ẞ", "日本 語😀", "", "  "]
    for text in [*odd, *(t for _, t in TEXTS if t)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == _ids(text)[:-1]


@pytest.mark.parametrize("size", [1, 3, 9, 40])
def test_short_documents_fill_their_sequences(size):
    limits = example_packing.Limits(segments=2048)
    examples = (example_packing.Example(i, size, size) for i in range(20_000 // size))
    sequences = [sum(n for _, n in s) for s in example_packing.Packer(limits, cut=True).pack(examples)]
    assert sum(sequences) == 20_000 // size * size
    assert all(n == 2048 or n & (n - 1) == 0 for n in sequences)


def test_each_limit_binds_for_some_conversations(spark):
    # Made-up turns: many short chats, some long questions, some long answers.
    turns = [(i, role, "word " * n) for i in range(300) for role, n in (("user", (1, 150, 5)[i % 3]), ("assistant", (2, 5, 120)[i % 3]))]
    turns += [(None, "user", None), (999, "assistant", "word " * 2000)]
    limits = example_packing.Limits(tokens=600, segments=6, loss_tokens=300)
    found = example_packing.pack_conversations(spark, spark.createDataFrame(turns, "conv_id long, role string, text string"), limits=limits).collect()
    assert len(found) == 302 and [r.example_id for r in found if r.sequence_id is None] == ["999"]
    sequences = {}
    for r in found:
        if r.sequence_id is not None:
            sequences.setdefault(r.sequence_id, []).append(r)
    totals = [(sum(r.length for r in s), len(s), sum(r.loss_tokens for r in s)) for s in sequences.values()]
    assert all(t <= 600 and n <= 6 and loss <= 300 for t, n, loss in totals)
    assert any(n == 6 for _, n, _ in totals) and any(t > 550 for t, _, _ in totals) and any(loss > 240 for *_, loss in totals)


def test_documents_are_packed_without_loss_or_gaps(spark):
    rows = example_packing.pack_documents(spark, documents(spark, TEXTS)).collect()
    texts, pieces, sequences = dict(TEXTS), {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert set(pieces) == set(texts)
    for i, own in pieces.items():
        ids, at = np.array(_ids(texts[i]), "<u4"), 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048 and at & (at - 1) == 0


def test_examples_stay_whole_under_all_limits(spark):
    rng = random.Random(2)
    rows = [(i, n := rng.randrange(1, 700), rng.randrange(n + 1)) for i in range(700)] + [(900, 3000, 1), (901, None, None)]
    limits = example_packing.Limits(tokens=1000, segments=5, loss_tokens=400)
    examples = spark.createDataFrame(rows, "example_id long, tokens long, loss_tokens long")
    found = example_packing.pack_examples(examples, limits=limits).collect()
    assert sorted(int(r.example_id) for r in found) == sorted(r[0] for r in rows)
    loss, used = {str(i): m for i, _, m in rows}, {}
    for r in found:
        used.setdefault(r.sequence_id, []).append(r)
    unplaced = {r.example_id for r in used.pop(None)}
    assert {"900", "901"} <= unplaced == {str(i) for i, n, m in rows if not n or n > 1000 or m > 400}
    for own in used.values():
        assert sum(r.length for r in own) <= 1000 and len(own) <= 5 and sum(loss[r.example_id] for r in own) <= 400


def test_token_matrix_gives_the_documents_back(spark):
    texts, back = dict(TEXTS), {}
    for r in token_matrix.token_matrix(spark, documents(spark, TEXTS), length=256).collect():
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == 256 and r.position_resets == r.cumulative_lengths[:-1]
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.cumulative_lengths, r.cumulative_lengths[1:]):
            back.setdefault(doc_id, {})[start] = ids[a:b].tolist()
        assert not ids[r.cumulative_lengths[-1] :].any()
    assert {i: sum((p for _, p in sorted(parts.items())), []) for i, parts in back.items()} == {i: _ids(t) for i, t in texts.items()}


def test_best_fit_takes_the_least_sufficient_room():
    rng = random.Random(4)
    lengths = [rng.randrange(1, 101) for _ in range(400)]
    room, want = [], 0
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in room if r >= n]
        if fitting:
            room.remove(min(fitting))
            room.append(min(fitting) - n)
        else:
            room.append(100 - n)
    rows = token_matrix.best_fit_decreasing(lengths, 100)
    assert sorted(i for row in rows for i in row) == list(range(400))
    assert sorted(100 - sum(lengths[i] for i in row) for row in rows) == sorted(room)


def test_every_source_stays_within_a_block_of_its_share():
    blocks, weights = {"a": 3000, "b": 500, "c": 40, "d": 1}, {"a": 5.0, "b": 3.0, "c": 1.3, "d": 0.7}
    slots = {}
    parts = source_mixing.phases(blocks, weights)
    for source, own in parts.items():
        for first, until, base, quota, period, at in own:
            for j in range(until - first):
                slots[base + j // quota * period + at[j % quota]] = source
    assert sorted(slots) == list(range(sum(blocks.values()))) and Counter(slots.values()) == blocks
    for source, own in parts.items():
        first, until, base, quota, period, _ = own[0]
        placed = 0
        for slot in range(until * period // quota):
            placed += slots[slot] == source
            assert abs(placed - (slot + 1) * quota / period) < 1


def test_blocks_hold_equally_much_text(spark):
    rng = random.Random(8)
    texts = {i: words(i, rng.randrange(1, 60)) for i in range(3000)}
    size = 1000
    mixed = source_mixing.mix_sources(spark, documents(spark, list(texts.items())), block_chars=size).collect()
    held = {}
    for r in mixed:
        blocks = held.setdefault(r.source, Counter())
        blocks[r.block] += len(texts[r.doc_id]) + 1
    assert sum(len(b) for b in held.values()) > 4 * source_mixing.BUCKET_BLOCKS
    for blocks in held.values():
        total = 0
        for n in range(max(blocks) + 1):
            total += blocks[n]
            assert n == max(blocks) or 0 <= total - (n + 1) * size < size


def test_mixing_keeps_rows_and_columns(spark):
    docs = documents(spark, TEXTS + [(None, "x"), (7, None), (7, None)])
    mixed = source_mixing.mix_sources(spark, docs, weights={"s0": 2, None: 1}, block_chars=2000).collect()
    assert len(mixed) == docs.count() and all(r.release <= r.slot < r.deadline for r in mixed)
    last = max(r.slot for r in mixed if r.source in ("s0", None))
    assert all(r.slot > last for r in mixed if r.source in ("s1", "s2"))
    ordered = source_mixing.in_mixed_order(spark, docs)
    assert ordered.columns == docs.columns
    assert sorted(map(str, ordered.collect())) == sorted(map(str, docs.collect()))
    assert source_mixing.mix_sources(spark, documents(spark, [])).count() == 0


def test_sequences_follow_the_mix_over_files_of_unequal_size(spark, tmp_path):
    # A document of 2048 tokens or more starts a sequence at once, so the first pieces show the order exactly.
    docs = documents(spark, [(i, words(i * 7919, 2100 + i * i)) for i in range(60)])
    want = [r.doc_id for r in source_mixing.mix_sources(spark, docs).orderBy("slot", "doc_id").collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or one small file holds everything
    try:
        corpus_pipeline.mix_sources(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
        stored = spark.read.parquet(str(tmp_path / "mixed"))
        assert len(stored.inputFiles()) > 3
        packed = corpus_pipeline.pack_sequences(spark, stored, "").where("start = 0").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r.doc_id for r in sorted(packed, key=lambda r: r.sequence_id)] == want


def test_pipeline_stages_hand_on_documents(spark, tmp_path):
    docs = documents(spark, ODD)
    spark.createDataFrame([(1, 1), (9, 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns and after.count() > 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    assert os.listdir(tmp_path)
