"""Exact top-k text search by BM25: an inverted index with block-max WAND pruning.

Statistics (document frequencies, mean length) are global, so scores from different shards
compare. Each task indexes its share of the documents, one shard of bounded size after the
other: posting lists by word, with the highest score of every list and of every block of it.

A query has a limit, the score of the k-th best document known. Going through its words from the
lowest maximum up, the word where the sum passes a small share of the limit is the pivot: a document
must get the rest from the pivot and the words after it. Of the candidates that do, those go whose
block can't reach the limit, and the rest is scored. Many queries go through a shard together, so that
the lists of common words are read by one matrix product for all of them.

The documents are searched in rounds, each many times larger than those before it together. So all
tasks but the first start with a limit, and what they find for a query doesn't grow with the number of
tasks. The results are merged by score; nothing is approximated.

Queries are worked off in batches of bounded size, each against all documents.

Defined results: words are runs of characters other than ASCII white space, A-Z
folded. Each distinct word of a query counts once. A null or empty text matches
nothing and is never found; documents without a common word aren't returned. Ties
go to the smaller key. Repeated rows are found as often as they stand there, but repeated
queries are asked once. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from raterollup.llm import sift
from raterollup.llm import words as W
from raterollup.llm.parts import runs

K1, B = 1.2, 0.75
#: Documents in a block, bytes of text in a shard, and bytes of query text in a batch.
BLOCK, SHARD_BYTES, BATCH_BYTES = 64, 16 << 20, 32 << 20
#: Each round has this share of the next one's documents, and the first at most ``FIRST``.
SHARE, FIRST = 0.06, 2000
#: A posting list is long if it holds one in so many documents of its shard.
LONG = 20
#: The share of a limit that the words before the pivot may give.
OPEN = 0.05
#: Bounds are sums of 32-bit numbers, so they may be off by this share; scores are exact.
SLACK = 1e-4
#: Numbers in a table of queries by documents or words, and candidates scored at a time.
CELLS, SCORED = 1 << 20, 1 << 12


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, word) pairs with counts, and the number of words of each text."""
    found = W.split(texts, W.SPACED_LOWER)
    doc = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    word = W.hashes(found)
    order = np.lexsort((word, doc))
    doc, word = doc[order], word[order]
    new = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (word[1:] != word[:-1])))) if len(doc) else np.zeros(0, np.int64)
    return doc[new], word[new], np.diff(np.append(new, len(doc))), np.diff(found.first)


class Wanted:
    """The words that queries ask for, as sorted hashes."""

    def __init__(self, words: np.ndarray):
        self.words, self.shift = np.append(words, ~np.uint64(0)), np.uint64(64 - max(1, len(words)).bit_length())
        self.start = np.searchsorted(words, np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift)

    def __len__(self) -> int:
        return len(self.words) - 1

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (text, wanted word's place) pairs with counts, and the number of words of each text."""
        found = W.split(texts, W.SPACED_LOWER)
        word = W.hashes(found)
        at = self.start[word >> self.shift]  # the first word with the same leading bits
        left = np.flatnonzero(self.words[at] < word)
        while len(left):
            at[left] += 1
            left = left[self.words[at[left]] < word[left]]
        known = (self.words[at] == word) & (at < len(self))
        lengths = np.diff(found.first)
        key = np.sort(np.repeat(np.arange(len(lengths)), lengths)[known] * len(self) + at[known])
        new = np.flatnonzero(np.diff(key, prepend=-1))
        return *np.divmod(key[new], len(self)), np.diff(np.append(new, len(key))), lengths


def _statistics(docs: DataFrame, wanted: Wanted) -> tuple[np.ndarray, float, int]:
    """For the words ``wanted`` the number of documents that hold them; the mean length; the number of documents."""

    def count(batches):
        seen, words, n = np.zeros(len(wanted), np.int64), 0, 0
        for piece in W.pieces(batches, "text"):
            _, at, _, lengths = wanted.find(piece.column("text"))
            seen += np.bincount(at, minlength=len(wanted))
            words, n = words + int(lengths.sum()), n + piece.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([np.append(seen, (words, n)).tobytes()], pa.binary())], ["counts"])

    partial = docs.select("text").mapInArrow(count, "counts binary").rdd.map(lambda row: np.frombuffer(row.counts, np.int64))
    total = partial.treeReduce(np.add, depth=3) if partial.getNumPartitions() else np.zeros(len(wanted) + 2, np.int64)
    return total[:-2], total[-2] / max(1, total[-1]), int(total[-1])


class Shard:
    """An index of some documents: for each the scores of its words, and for each word its postings and their maxima."""

    def __init__(self, doc: np.ndarray, word: np.ndarray, score: np.ndarray, docs: int):
        """``doc`` ascends; words go by their places among those wanted."""
        self.words, local = np.unique(word, return_inverse=True)
        self.docs, self.word, self.score = docs, local, score
        self.first = np.searchsorted(doc, np.arange(docs + 1))
        order = np.argsort(local, kind="stable")
        self.posting, self.given, self.start = doc[order], score[order], np.searchsorted(local[order], np.arange(len(self.words) + 1))
        new = np.flatnonzero(np.diff(self.posting // BLOCK + local[order] * (docs // BLOCK + 1), prepend=-1))
        self.block, self.highest = self.posting[new] // BLOCK, np.maximum.reduceat(self.given, new) if len(new) else score[:0]
        self.block_start = np.searchsorted(new, self.start)
        self.most = np.maximum.reduceat(self.highest, self.block_start[:-1]) if len(new) else score[:0]
        self.by_most = np.argsort(self.most, kind="stable")
        self.rank = np.argsort(self.by_most)
        # Long lists are written out, a place for each document and block, so that one product reads them for many queries.
        long = np.flatnonzero(np.diff(self.start) * LONG >= docs)
        self.row = np.full(len(self.words), -1)
        self.row[long] = np.arange(len(long))
        self.long, self.long_blocks = np.zeros((len(long), docs), np.float32), np.zeros((len(long), docs // BLOCK + 1), np.float32)
        for row, w in enumerate(long.tolist()):
            own, blocks = slice(self.start[w], self.start[w + 1]), slice(self.block_start[w], self.block_start[w + 1])
            self.long[row, self.posting[own]], self.long_blocks[row, self.block[blocks]] = self.given[own], self.highest[blocks]

    def search(self, terms: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """The documents that score ``limit`` or more for sorted ``terms``, and their scores."""
        return self.search_all(np.zeros(len(terms), np.int64), terms, np.array([limit], float))[1:]

    def _sums(self, query: np.ndarray, at: np.ndarray, queries: int, long: np.ndarray, places: np.ndarray, values: np.ndarray, start: np.ndarray) -> np.ndarray:
        """For each query and place what the lists of its words ``at`` give together."""
        row, width = self.row[at], long.shape[1]
        asked = np.zeros((queries, len(long)), np.float32)
        asked[query[row >= 0], row[row >= 0]] = 1
        query, at = query[row < 0], at[row < 0]
        length = start[at + 1] - start[at]
        entries = runs(start[at], length)
        short = np.bincount(np.repeat(query * width, length) + places[entries], values[entries], minlength=queries * width)
        return asked @ long + short.reshape(queries, width)

    def search_all(self, query: np.ndarray, terms: np.ndarray, limits: np.ndarray, k: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For queries 0, 1, ... with their ``limits``: query, document and score of all that reach them.

        ``query`` ascends and tells whose each of the ``terms`` is. With ``k``, a query without a limit gets its best ``k`` at least.
        """
        if not len(self.words):
            return query[:0], query[:0], self.score[:0]
        at = np.minimum(np.searchsorted(self.words, terms), len(self.words) - 1)
        known = self.words[at] == terms
        key = np.sort(query[known] * len(self.words) + self.rank[at[known]])
        query, at = key // len(self.words), self.by_most[key % len(self.words)]
        # What each word and those before it in its query can give together.
        total, first = np.append(0, np.cumsum(self.most[at])), np.searchsorted(query, np.arange(len(limits) + 1))
        upto, lowest = total[1:] - total[first[query]], limits * (1 - SLACK) - 1e-6
        hopeful = (total[first[1:]] - total[first[:-1]] >= lowest)[query]
        query, at, upto = query[hopeful], at[hopeful], upto[hopeful]
        skipped, rest = upto <= limits[query] * OPEN, np.zeros(len(limits))
        np.maximum.at(rest, query[skipped], upto[skipped])
        partly = self._sums(query[~skipped], at[~skipped], len(limits), self.long, self.posting, self.given, self.start)
        if 0 < k < self.docs and (new := np.flatnonzero(limits <= 0)).size:
            lowest[new] = np.partition(partly[new], -k, axis=1)[:, -k] * (1 - SLACK) - 1e-6
        q, doc = np.nonzero(partly >= np.maximum(lowest - rest, 1e-12)[:, None])
        live = np.bincount(q, minlength=len(limits))[query] > 0
        query, at = query[live], at[live]
        bound = self._sums(query, at, len(limits), self.long_blocks, self.block, self.highest, self.block_start)
        good = bound[q, doc // BLOCK] >= lowest[q]
        q, doc = q[good], doc[good]
        asked, score = np.zeros((len(limits), len(self.words)), bool), np.zeros(len(q))
        asked[query, at] = True
        for a in range(0, len(q), SCORED):
            some = slice(a, a + SCORED)
            own = self.first[doc[some] + 1] - self.first[doc[some]]
            entries, pair = runs(self.first[doc[some]], own), np.repeat(np.arange(len(own)), own)
            score[some] = np.bincount(pair, self.score[entries] * asked[q[some][pair], self.word[entries]], minlength=len(own))
        good = score >= np.maximum(limits[q] - 1e-9, 1e-12)
        return q[good], doc[good], score[good]


def _search(first: np.ndarray, terms: np.ndarray, limits: np.ndarray, wanted: Wanted, idf: np.ndarray, mean: float, k: int):
    """A function over a task's documents that yields each query's best k of them, as far as they reach its limit.

    ``terms[first[q]:first[q + 1]]`` are the words of query ``q``.
    """

    def run(batches):
        best: dict[int, list[tuple]] = {}
        limit = limits.copy()
        for piece in W.pieces(batches, "text", SHARD_BYTES):
            ids = piece.column("id").to_pylist()
            doc, at, count, lengths = wanted.find(piece.column("text"))
            shard = Shard(doc, at, idf[at] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[doc] / mean)), len(ids))
            together = max(1, CELLS // max(len(ids), len(shard.words)))
            for a in range(0, len(limit), together):
                b = min(a + together, len(limit))
                q, docs, scores = shard.search_all(np.repeat(np.arange(b - a), np.diff(first[a : b + 1])), terms[first[a] : first[b]], limit[a:b], k)
                ends = np.append(np.flatnonzero(np.diff(q)) + 1, len(q)).tolist() if len(q) else []
                for start, end in zip([0, *ends], ends):
                    own = a + int(q[start])
                    rows = [(-s, ids[d] is None, ids[d]) for d, s in zip(docs[start:end].tolist(), scores[start:end].tolist())]
                    best[own] = sorted(best.get(own, []) + rows, key=_order)[:k]
                    if len(best[own]) == k:
                        limit[own] = max(limit[own], -best[own][-1][0])
        rows = [(q, key, -score) for q, own in best.items() for score, _, key in own]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows], pa.float64())], ["query", "id", "score"])

    return run


def _order(row: tuple) -> tuple:
    """By score, then key; null keys last."""
    return row[:2] if row[1] else row


def top(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: query_id, rank (from 1), the key and the score."""
    keep, kind = sift.Tables(docs.sparkSession, "search"), docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    asked = keep(queries.select(F.col(key).alias("query_id"), F.col(text).alias("text")).where("length(text) > 0").distinct())
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    batches, out = max(1, -(-size // BATCH_BYTES)), None
    place = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 40)) / float(1 << 40)  # tells a document's round
    asked = asked.withColumn("batch", F.pmod(F.xxhash64("query_id"), F.lit(batches)))
    for batch in range(batches):
        own = asked.where(F.col("batch") == batch).select("query_id", "text").toArrow().combine_chunks()
        q, word, _, _ = _terms(own.column("text"))
        wanted, term = np.unique(word, return_inverse=True)
        if not len(wanted):
            continue
        wanted = Wanted(wanted)
        seen, mean, n = _statistics(docs, wanted)
        idf = np.log(1 + (n - seen + 0.5) / (seen + 0.5))
        new = np.flatnonzero(np.diff(q, prepend=-1))
        first, limits = np.append(new, len(q)), np.zeros(len(new))
        named = docs.sparkSession.createDataFrame(pa.table({"query": pa.array(np.arange(len(new)), pa.int32()), "query_id": own.column("query_id").take(pa.array(q[new]))}))
        shares, found = [1.0], None
        while shares[0] * n > FIRST:
            shares.insert(0, shares[0] * SHARE)
        for before, share in zip([0.0, *shares], shares):
            some = docs.where((place >= before) & (place < share)) if len(shares) > 1 else docs
            some = some.repartition(1) if share < 1 and not before else some  # a bounded number of documents
            more = keep(some.mapInArrow(_search(first, term, limits, wanted, idf, mean, k), f"query int, id {kind}, score double"))
            found = more if found is None else found.union(more)
            if share < 1:
                best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"))).alias("best")
                for row in found.select("query", "score", best).where(F.col("best") == k).collect():
                    limits[row.query] = row.score
        found = found.join(named, "query").select(F.lit(batch).alias("batch"), "query", "query_id", "id", "score")
        out = found if out is None else out.union(found)
    if out is None:
        return docs.limit(0).select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(key), F.lit(0.0).alias("score"))
    rank = F.row_number().over(Window.partitionBy("batch", "query").orderBy(F.desc("score"), "id")).alias("rank")
    return out.select("query_id", rank, F.col("id").alias(key), "score").where(F.col("rank") <= k)
