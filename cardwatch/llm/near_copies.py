"""Groups of nearly equal documents: MinHash signatures joined by multi-index Hamming search.

A document's signature has CHUNKS chunks of CHUNK_SYMBOLS symbols, each the b-bit
MinHash of its word shingles. Two signatures that differ in fewer than 2 * CHUNKS
symbols have, by the pigeonhole principle, a chunk with one error at most. So each
document is filed under every chunk with each one of its symbols left out, and all
pairs under that distance meet under some key.

Documents under a key are linked in a star, which leaves groups of candidates whole
without listing their pairs. Within a group, complete shingle sets are compared. A group
too large for one task is divided into blocks; what isn't connected to the group's
first document within its own block is compared with the other blocks too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import Rows, map_rows
from cardwatch.operators.components import connected_components
from cardwatch.session import checkpoint_root, work_root

SHINGLE_WORDS = 5
CHUNKS = 8
CHUNK_SYMBOLS = 6
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
SYMBOL_BITS = 16
REMEMBERED = 1 << 18  # word hashes kept at once, in every Python process
BLOCK_SHINGLES = 400_000  # shingles of a group that one block holds
AT_ONCE = 4096  # shingles hashed at once


def _odd_numbers(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1 << 63, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_HASHES = _odd_numbers(1, SYMBOLS)
_PLACES = _odd_numbers(2, SYMBOLS)
_WORDS = _odd_numbers(3, SHINGLE_WORDS)
_KEYS = _odd_numbers(4, SYMBOLS)
_SPREAD = np.uint64(0xFF51AFD7ED558CCD)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _SPREAD
    return x ^ (x >> np.uint64(29))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


_word_hashes = _WordHashes()


def shingles(text: str) -> np.ndarray:
    """The document's set: sorted 64-bit hashes of its runs of five words, A-Z in lower case; of all words if there are fewer."""
    words = text.encode().lower().split()
    codes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    if not len(codes):
        return codes
    size = min(SHINGLE_WORDS, len(codes))
    runs = len(codes) - size + 1
    total = np.full(runs, size, np.uint64)
    for i in range(size):
        total = _mixed(total + codes[i : i + runs] * _WORDS[i])
    return np.unique(total)


def signature_keys(found: np.ndarray) -> np.ndarray:
    """The keys of a set's signature: each chunk with one symbol left out."""
    least = np.full(SYMBOLS, ~np.uint64(0))
    for at in range(0, len(found), AT_ONCE):
        least = np.minimum(least, (found[at : at + AT_ONCE, None] * _HASHES).min(0))
    symbols = _mixed(least) >> np.uint64(64 - SYMBOL_BITS)
    placed = _mixed((symbols + np.uint64(1)) * _PLACES).reshape(CHUNKS, CHUNK_SYMBOLS)
    rest = placed.sum(1, keepdims=True, dtype=np.uint64) - placed
    return _mixed(rest.ravel() + _KEYS).view(np.int64)


def _sign(rows: Rows) -> Rows:
    for doc_id, text in rows:
        found = shingles(text)
        if len(found) and doc_id is not None:
            yield doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), signature_keys(found).tolist()
        else:
            yield doc_id, len(found), None, None


def link_sets(ids: list[int], sets: list[np.ndarray], similarity: int) -> Iterator[tuple[int, int]]:
    """(id, smallest id of its component), where sets with ``similarity`` percent of their union in common are linked.

    A search from set to set: each set reached is compared with those not reached yet, so
    a large group of like sets takes few comparisons and no list of pairs.
    """
    order = sorted(range(len(ids)), key=lambda i: len(sets[i]))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    own = [codes[e - n : e] for e, n in zip(ends, sizes)]
    marked = np.zeros(len(values), np.int32)

    left = np.arange(len(ids))  # not reached yet, by size
    flat, starts = codes, ends - sizes
    gone = np.zeros(len(ids), bool)
    for first in range(len(ids)):
        if gone[first]:
            continue
        gone[first] = True
        reached, at = [first], 0
        while at < len(reached):
            current = reached[at]
            at += 1
            n = sizes[current]
            low = np.searchsorted(sizes[left], -(-similarity * n // 100))
            high = np.searchsorted(sizes[left], 100 * n // similarity, "right")
            if low >= high:
                continue
            marked[own[current]] = 1
            begin, end = starts[low], starts[high - 1] + sizes[left[high - 1]]
            common = np.add.reduceat(marked[flat[begin:end]], starts[low:high] - begin)
            marked[own[current]] = 0
            near = left[low:high]
            linked = near[(100 * common >= similarity * (n + sizes[near] - common)) & ~gone[near]]
            gone[linked] = True
            reached.extend(linked.tolist())
            if 2 * np.count_nonzero(gone[left]) > len(left):
                left = left[~gone[left]]
                if not len(left):
                    break
                flat = np.concatenate([own[i] for i in left])
                starts = np.cumsum(sizes[left]) - sizes[left]
        root = min(ids[i] for i in reached)
        for i in reached:
            yield ids[i], root


def find_near_copies(docs: DataFrame, similarity: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their sets of five-word shingles have at least
    ``similarity`` percent of their union in common; a component is what links connect,
    named by its smallest id, and that document is kept. Documents without words or
    with a NULL text are linked with nothing, and so are rows without id, which are kept.
    Rows that repeat an id share a component.
    """
    checkpoint_root(docs.sparkSession)
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = map_rows(own, _sign, "doc_id long, n_shingles long, digest binary, keys array<long>").checkpoint()

    # Equal sets are one from here on.
    equal = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = signed.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    filed = firsts.select("doc_id", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    stars = filed.join(shared, "key").where("doc_id <> low").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    groups = connected_components(stars)

    links = _compare(own, groups.join(signed.select(F.col("doc_id").alias("node"), "n_shingles"), "node"), similarity)
    found = connected_components(links)

    roots = equal.join(found, equal["first"] == found["node"], "left").select(
        "digest", F.coalesce("root", "first").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return signed.join(roots, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, similarity: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, with all its columns, with one document left of each group that :func:`find_near_copies` finds."""
    found = find_near_copies(docs, similarity, id_col, text_col)
    dropped = found.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, docs[id_col].cast("long") == dropped["doc_id"], "left_anti")


def _compare(own: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) that connect what is similar within each group of candidates.

    A large group is divided into blocks. First each block is compared within itself and
    with the group's root. Documents connected to the root are connected to each other,
    so only the rest has to meet the other blocks. For a large group of like documents
    the work so grows with its size, not with the square of it.
    """
    nodes = members.groupBy("root", "node").agg(F.sum("n_shingles").alias("n_shingles"))
    sizes = nodes.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    placed = nodes.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    # All texts are shuffled once, to find those of candidates; both comparisons read these from storage.
    stored = work_root(own.sparkSession, "candidates")
    own.join(placed, own["doc_id"] == placed["node"]).drop("doc_id").write.parquet(stored)
    texts = own.sparkSession.read.parquet(stored)
    other_blocks = F.explode(F.expr("filter(sequence(0L, blocks - 1), o -> o <> block)")).alias("block")
    no_part = F.lit(0).cast("long").alias("part")
    roots = texts.where("node = root AND blocks > 1").select("root", other_blocks, no_part, "node", "text")
    near = _linked(texts.select("root", "block", no_part, "node", "text").unionByName(roots), similarity).checkpoint()

    divided = texts.where("blocks > 1")
    if divided.isEmpty():
        return near
    settled = near.select(F.col("a").alias("node"), F.col("b").alias("root"))
    rest = divided.where("node <> root").join(settled, ["root", "node"], "left_anti")
    parts = rest.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    guests = rest.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("node", F.lit("part")), "parts"))
    hosts = divided.join(parts, "root").withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    met = hosts.select("root", "block", "part", "node", "text").unionByName(guests.select("root", other_blocks, "part", "node", "text"))
    return near.unionByName(_linked(met, similarity))


def _linked(texts: DataFrame, similarity: int) -> DataFrame:
    """(a, b) for each node a whose component within its ``root, block, part`` has a smaller id b."""

    def link(group: pd.DataFrame) -> pd.DataFrame:
        found = link_sets(group["node"].tolist(), [shingles(t) for t in group["text"]], similarity)
        return pd.DataFrame([(a, b) for a, b in found if a != b], columns=["a", "b"]).astype("int64")

    return texts.groupBy("root", "block", "part").applyInPandas(link, "a long, b long")
