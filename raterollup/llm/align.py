"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers encode the same bytes. A token of one and a token of the other are linked where
their bytes overlap, and places where tokens of both end cut a text into groups.

How often a pair is linked is counted over the whole corpus, in two passes. The first finds the
pairs of each text. The distinct pairs get the numbers of a minimal perfect hash, and each task
adds its counts to a dense vector with one place per pair; the vectors are summed as a tree. The
second pass aligns the texts again and looks the counts up. The pair at a place is compared with
the one looked up, so a pair that isn't there counts 0. A table holds about ``PAIRS`` pairs. If
there are more, tokens of the first tokenizer are dealt to several tables, one after the other.

Defined results: control strings in a text are plain text. A null or empty text has no tokens, nor
has one that a tokenizer changes (its tokens' bytes aren't those of a space and the text). Repeated
rows count each. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from raterollup.llm import parts as P
from raterollup.llm import sift
from raterollup.llm import words as W
from raterollup.llm.perfect import PerfectHash

#: Pairs in a table, about; each takes 16 bytes in every worker.
PAIRS = 1 << 22
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@lru_cache(maxsize=1)
def _pieces(path: str) -> tuple:
    """The model, the bytes of its pieces, and a memory of parts."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    words = P.Vocabulary.of([bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])
    # It puts a space before every text. A line feed after that keeps it apart, and both tokens go.
    return model, words, P.Memory(lambda values: [ids[2:] for ids in model.encode(["\n" + v for v in values], num_threads=1)])


class Aligned(NamedTuple):
    """Texts, their parts, and the links of each part."""

    parts: P.Parts
    whole: np.ndarray  # of each text, whether it has tokens
    counts: dict[str, np.ndarray]  # of each part
    part: np.ndarray  # of each link
    pair: np.ndarray  # of each link, the first token's id times 2^32 and the second's
    tokens: tuple  # by each tokenizer: the ids, and whether a group ends there

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Values of the parts, summed for each text."""
        total = np.concatenate(([0], np.cumsum(values[self.parts.which])))
        return np.where(self.whole, total[self.parts.first[1:]] - total[self.parts.first[:-1]], 0).astype(np.int64)


def _differ(tokens: list[tuple[np.ndarray, np.ndarray]], words: tuple[P.Vocabulary, P.Vocabulary], found: P.Parts) -> np.ndarray:
    """Of each part, whether the tokens' bytes aren't its own."""
    sizes = found.end - found.begin
    bad = np.zeros(len(sizes), bool)
    for (ids, lengths), vocabulary in zip(tokens, words):
        at = np.repeat(np.arange(len(sizes)), lengths)
        same = np.bincount(at, vocabulary.size[ids], minlength=len(sizes)) == sizes
        own = found.data[P.runs(found.begin[same], sizes[same])]
        wrong = np.flatnonzero(own != vocabulary.spell(ids[same[at]]))
        bad |= ~same
        bad[np.flatnonzero(same)[np.searchsorted(np.cumsum(sizes[same]), wrong, side="right")]] = True
    return bad


def _among(some: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of some numbers are among the ordered ones, whose last is at least as large."""
    return ordered[np.searchsorted(ordered, some)] == some if len(ordered) else np.zeros(len(some), bool)


def aligned(texts: pa.Array, one: str, two: str) -> Aligned:
    found, words = P.split(texts), (P.byte_level(one), _pieces(two)[1])
    tokens = [P.memory(one).tokens(found), _pieces(two)[2].tokens(found)]
    bad, n = _differ(tokens, words, found), len(found.keys)
    texts_bad = np.concatenate(([0], np.cumsum(bad[found.which])))
    whole = (np.diff(W.utf8(texts)[0]) > 0) & (texts_bad[found.first[1:]] == texts_bad[found.first[:-1]])
    (a, b), (in_a, in_b) = zip(*[(ids[~bad[at]], at[~bad[at]]) for ids, lengths in tokens for at in [np.repeat(np.arange(n), lengths)]])
    end_a, end_b = np.cumsum(words[0].size[a]), np.cumsum(words[1].size[b])
    low = np.searchsorted(end_b, end_a - words[0].size[a], side="right")
    links = np.searchsorted(end_b - words[1].size[b], end_a) - low
    last_a, last_b = _among(end_a, end_b), _among(end_b, end_a)
    part = np.repeat(in_a, links)
    counts = {name: np.bincount(x, minlength=n) for name, x in zip(_COUNTS, (in_a, in_b, in_a[last_a], part))}
    return Aligned(found, whole, counts, part, np.repeat(a, links) << 32 | b[P.runs(low, links)], ((a, last_a), (b, last_b)))


@lru_cache(maxsize=1)
def _shown(one: str, two: str) -> tuple[np.ndarray, np.ndarray]:
    """Every id of both tokenizers as text, with the mark inside a group and with that at its end, and the lengths of these."""
    sizes = len(P.byte_level(one).size), len(_pieces(two)[1].size)
    names = [f"{i}{mark}" for size, marks in zip(sizes, (",|", ",;")) for i in range(size) for mark in marks]
    return np.array(names, object), np.array([len(name) for name in names])


def grouped(found: Aligned, one: str, two: str) -> np.ndarray:
    """The groups of each part, as text."""
    (a, last_a), (b, last_b) = found.tokens
    names, sizes = _shown(one, two)
    before_a, before_b = (np.append(0, np.flatnonzero(last) + 1) for last in (last_a, last_b))  # tokens before each group
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + before_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
    order[np.arange(len(b)) + before_a[np.cumsum(last_b) - last_b + 1]] = 2 * (len(P.byte_level(one).size) + b) + last_b
    text = "".join(names[order].tolist())
    ends = np.append(0, np.cumsum(sizes[order]))[np.cumsum(found.counts["n_a"] + found.counts["n_b"])].tolist()
    return np.array([text[i:j] for i, j in zip([0, *ends], ends)], object)


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]


def linked(found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, and how many of the texts hold each."""
    pairs = _distinct(found.pair)
    local = np.searchsorted(pairs, found.pair)
    doc = np.repeat(np.arange(len(found.whole)), np.diff(found.parts.first))
    held = _distinct((doc * len(found.parts.keys) + found.parts.which)[found.whole[doc]])
    doc, part = np.divmod(held, max(1, len(found.parts.keys)))
    links = found.counts["n_links"]
    both = np.repeat(doc * len(pairs), links[part]) + local[P.runs((np.cumsum(links) - links)[part], links[part])]
    counts = np.bincount(_distinct(both) % max(1, len(pairs)), minlength=len(pairs))
    return pairs[counts > 0], counts[counts > 0]


class Counts(NamedTuple):
    """Pairs by number, the documents that hold each, and the highest count of each first token."""

    index: PerfectHash
    pairs: np.ndarray
    docs: np.ndarray
    best: np.ndarray

    def of(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair, and whether none is higher for its first token."""
        at = self.index.of(pairs.view(np.uint64))
        known = self.pairs[at] == pairs
        count = np.where(known, self.docs[at], 0)
        return count, known & (count == self.best[np.minimum(pairs >> 32, len(self.best) - 1)])


def _counted(seen: DataFrame, pairs: np.ndarray) -> Counts:
    """Sum the counts of ``seen`` (pair, docs) for the given pairs."""
    index = PerfectHash(pairs.view(np.uint64))
    by_number = np.full(len(pairs) + 1, -1, np.int64)  # the last place stands for unknown pairs
    by_number[index.of(pairs.view(np.uint64))] = pairs

    def add(batches):
        total = np.zeros(len(pairs) + 1, np.int64)
        for batch in batches:
            np.add.at(total, index.of(batch.column("pair").to_numpy().view(np.uint64)), batch.column("docs").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["docs"])

    partial = seen.mapInArrow(add, "docs binary").rdd.map(lambda row: np.frombuffer(row.docs, np.int64))
    docs = partial.treeReduce(np.add, depth=3) if partial.getNumPartitions() else np.zeros(len(pairs) + 1, np.int64)
    best = np.zeros(int(pairs.max(initial=0) >> 32) + 1, np.int64)
    np.maximum.at(best, by_number[:-1] >> 32, docs[:-1])
    return Counts(index, by_number, docs, best)


def align(docs: DataFrame, one: str, two: str, key: str = "doc_id", text: str = "text", most: int = PAIRS) -> DataFrame:
    """A row per document: its tokens by both tokenizers, groups and links, and how common its links are in the corpus.

    ``one`` is the file of a byte-level tokenizer, ``two`` that of a piece model. ``n_best`` counts the
    links that are the most common ones of their first token, ``count_sum`` adds up the links' counts.
    ``groups`` is a digest of the token ids of each group.
    """
    keep, kind = sift.Tables(docs.sparkSession, "alignment"), docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def first(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs, counts = linked(aligned(batch.column("text"), one, two))
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "docs"])

    seen = keep(W.map_texts(docs.select("text"), first, "pair long, docs long"))
    distinct = keep(seen.select("pair").distinct())
    tables = -(-distinct.count() // most) or 1
    if tables > 1:
        docs = keep(docs.withColumn("row", F.monotonically_increasing_id()))

    def second(counted: Counts):
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = aligned(batch.column("text"), one, two)
            count, best = counted.of(found.pair)
            sums = [found.per_text(x) for x in (*found.counts.values(), *(np.bincount(found.part, x, minlength=len(found.parts.keys)).astype(np.int64) for x in (best, count)))]
            bounds, groups = found.parts.first.tolist(), grouped(found, one, two)
            shown = ("".join(groups[found.parts.which[i:j]])[:-1].encode() if ok else None for i, j, ok in zip(bounds, bounds[1:], found.whole))
            digests = pa.array(["" if x is None else hashlib.sha256(x).hexdigest() for x in shown], pa.string())
            own = [c for c in batch.schema.names if c != "text"]
            return pa.RecordBatch.from_arrays([*map(batch.column, own), *map(pa.array, sums), digests], [*own, *_COUNTS, "n_best", "count_sum", "groups"])

        return work

    table = F.pmod(F.hash(F.shiftright("pair", 32)), F.lit(tables))
    columns, out = f"{', '.join(f'{c} long' for c in (*_COUNTS, 'n_best', 'count_sum'))}, groups string", []
    for k in range(tables):
        pairs = np.array(distinct.where(table == k).toArrow().column("pair"), np.int64)
        own = f"id {kind}, row long, " if tables > 1 else f"id {kind}, "
        out.append(W.map_texts(docs, second(_counted(seen.where(table == k), pairs)), own + columns))
    found = out[0]
    if tables > 1:
        for more in out[1:]:
            found = found.union(more)
        same = [F.first(c).alias(c) for c in ("id", *_COUNTS, "groups")]
        found = found.groupBy("row").agg(*same, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.select(F.col("id").alias(key), *_COUNTS, "n_best", "count_sum", "groups")
