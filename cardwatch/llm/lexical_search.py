"""The best documents for each of many queries, by the words that they share, exactly.

Each task takes its documents in shards. A shard's posting lists, one for each word, are cut
into blocks of like documents, and each block is summarised by the greatest impact that
every word has in any of its documents. A query's score against the summary is then an upper
bound for the whole block, tight because its documents are alike. A block is skipped only if
this bound lies below the score of the worst document that still counts, so nothing is lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.batches import Rows, map_rows
from cardwatch.session import work_root

SHARD_BYTES = 48 << 20  # one shard's impacts, at four bytes for each document and query word
MAX_TERMS = 8192  # distinct words of the queries that are answered in one go
BLOCK = 32  # documents to a block, on average
DIRECTIONS = 16  # random directions by which documents are compared

# Words are runs of ASCII letters, digits and all characters beyond ASCII; only ASCII letters change case.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

Query = tuple[np.ndarray, np.ndarray]  # numbers of its distinct words, and how much each one counts


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, in UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _count_terms(vocabulary: dict[bytes, int]):
    def count(rows: Rows) -> Iterator[tuple]:
        for doc_id, text in rows:
            words = words_of(text)
            if words:
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                yield doc_id, len(words), list(counts), list(counts.values())

    return count


class Shard:
    """Some documents with the impact of every query word in each, and the words' posting lists in blocks.

    ``together`` has for each word those that some query holds beside it, itself included, in ascending order.
    """

    def __init__(self, ids: list[int], impacts: np.ndarray, together: dict[int, np.ndarray]) -> None:
        self.ids, self.impacts, self.together = np.array(ids, np.int64), impacts, together
        self.greatest = impacts.max(axis=0)
        directions = np.random.default_rng(0).choice(np.float32([-1, 1]), (impacts.shape[1], DIRECTIONS))
        place = impacts.astype(np.float32) @ directions
        self.place = place / np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-9)
        self.known: dict[int, tuple[list[np.ndarray], np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The documents that hold ``term`` by likeness, and each block's greatest impact of the words together with it."""
        if term not in self.known:
            self.known[term] = self._blocks(np.flatnonzero(self.impacts[:, term]), self.together[term])
        return self.known[term]

    def _blocks(self, docs: np.ndarray, terms: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        nearest = (self.place[docs] @ self.place[docs[::BLOCK]].T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        docs = docs[order]
        return np.split(docs, starts[1:]), np.maximum.reduceat(self.impacts[np.ix_(docs, terms)], starts, axis=0)


class Best:
    """The highest-scoring documents of one query so far; of equal scores, the smallest ids."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def needed(self) -> int:
        """The least score with which a document may still enter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[: self.size]
        first = first[scores[first] > 0]
        self.scores, self.ids = scores[first], ids[first]


def search_shard(shard: Shard, query: Query, best: Best) -> int:
    """Let the shard's documents enter ``best``; returns how many had to be scored."""
    terms, weights = query
    reach = weights * shard.greatest[terms]
    order = np.argsort(-reach, kind="stable")
    order = order[reach[order] > 0]
    terms, weights = terms[order], weights[order]
    left = np.cumsum(reach[order][::-1])[::-1]
    done = np.zeros(len(shard.ids), bool)
    for n, term in enumerate(terms):
        # A document met here for the first time lacks the words before this one, or lay in a block that was out of reach.
        if left[n] < best.needed():
            break
        blocks, summaries = shard.blocks(int(term))
        bounds = summaries[:, np.searchsorted(shard.together[int(term)], terms[n:])] @ weights[n:]
        for at in np.argsort(-bounds):
            if bounds[at] < best.needed():
                break
            docs = blocks[at][~done[blocks[at]]]
            if len(docs):
                done[docs] = True
                best.add(shard.impacts[np.ix_(docs, terms)] @ weights, shard.ids[docs])
    return int(done.sum())


def words_together(queries: list[Query]) -> dict[int, np.ndarray]:
    """For each word, the words of all queries that hold it."""
    found: dict[int, set[int]] = {}
    for terms, _ in queries:
        for term in terms.tolist():
            found.setdefault(term, set()).update(terms.tolist())
    return {term: np.array(sorted(others), np.int64) for term, others in found.items()}


NO_ID = np.iinfo(np.int64).max


def _search(queries: list[Query], n_terms: int, n_docs: int, n_words: int, size: int):
    together = words_together(queries)

    def shards(rows: Rows) -> Iterator[Shard]:
        room = max(1, SHARD_BYTES // (4 * n_terms))
        ids, impacts = [], np.zeros((room, n_terms), np.int32)
        for doc_id, length, terms, counts in rows:
            times = np.array(counts, np.int64)
            spread = 75 + (25 * length * n_docs) // n_words
            impacts[len(ids), terms] = (1_000_000_000 * times) // (1000 * times + 12 * spread)
            ids.append(NO_ID if doc_id is None else doc_id)
            if len(ids) == room:
                yield Shard(ids, impacts, together)
                ids, impacts = [], np.zeros((room, n_terms), np.int32)
        if ids:
            yield Shard(ids, impacts[: len(ids)], together)

    def search(rows: Rows) -> Iterator[tuple]:
        found = [Best(size) for _ in queries]
        for shard in shards(rows):
            for query, best in zip(queries, found):
                search_shard(shard, query, best)
        for number, best in enumerate(found):
            for doc_id, score in zip(best.ids.tolist(), best.scores.tolist()):
                yield number, None if doc_id == NO_ID else doc_id, score

    return search


def _in_blocks(items: Iterator[tuple]) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Queries in blocks of at most :data:`MAX_TERMS` distinct words (a longer query is a block of its own)."""
    held, known = [], set()
    for item_id, text in items:
        words = words_of(text)
        if held and len(known.union(words)) > MAX_TERMS:
            yield held
            held, known = [], set()
        held.append((item_id, words))
        known.update(words)
    if held:
        yield held


def rank_documents(docs: DataFrame, queries: DataFrame, size: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: for every row of ``queries`` (item_id, text) the ``size`` best of all ``docs``.

    A word's weight grows with its rarity; within a document its impact grows with its
    occurrences, and less in long documents. Only scores above 0 count. Equal scores are
    ranked by ascending doc_id, NULL last. Texts without a word, NULL ones included, match nothing;
    neither do queries without one. Each repeated row of either table counts on its own.

    The queries pass through the driver in blocks of bounded vocabulary; each block reads all documents.
    """
    spark = docs.sparkSession
    stored = work_root(spark, "lexical-search")
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = queries.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    schema = "item_no long, item_id long, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for number, block in enumerate(_in_blocks(items)):
        vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for _, words in block for w in words))}
        if not vocabulary:
            continue
        path = f"{stored}/{number}"
        counted = map_rows(own, _count_terms(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>")
        counted.write.parquet(f"{path}/terms")
        counted = spark.read.parquet(f"{path}/terms")
        n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # MAX_TERMS rows at most
        weight = [int(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]
        asked = []
        for _, words in block:
            times = Counter(vocabulary[w] for w in words)
            asked.append((np.array(list(times), np.int64), np.array([weight[t] * n for t, n in times.items()], np.int64)))
        search = _search(asked, len(vocabulary), n_docs, n_words, size)
        names = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(block)], "item_no long, item_id long")
        hits = map_rows(counted.where(F.size("terms") > 0), search, "item_no long, doc_id long, score long")
        hits = hits.join(F.broadcast(names), "item_no")  # as many rows as queries in the block
        hits.select((F.col("item_no") + F.lit(number << 32)).alias("item_no"), "item_id", "doc_id", "score").write.parquet(f"{path}/found")
        found = found.unionByName(spark.read.parquet(f"{path}/found"))
    best_first = Window.partitionBy("item_no").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= size).select("item_id", "rank", "doc_id", "score")
