"""Cross-entropy difference of two language models, per document.

A target model and a background model count the same sequences of one to three
words and share one vocabulary, the words of all documents. Each predicts a word from
the two before it and backs off to shorter sequences where it saw little. The score is
the mean over a document's words of background loss less target loss, in bits: above 0
reads more like the target. A document's own words are taken out of both models while it
is scored; otherwise they would know its rare sequences from the document itself.

The counts grow with the corpus and are never gathered in one place. Documents are dealt
into blocks of bounded size and sequences into as many shards. Each block sends each
shard its sorted sequences with their counts, and gets the totals back in the same order.
Sequences go by hashes of ``BITS`` bits, of which only the steps from one to the next are sent.

Defined results: words are runs of characters other than ASCII white space, A-Z folded.
A null or empty text has no tokens and NULL losses and score. Repeated rows each get a
row. Without any target text both models still work, the target one being uniform.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import zstandard
from pyspark.sql import DataFrame

from raterollup.llm import words as W

#: Words in the longest sequence; the last is predicted from the others.
ORDER = 3
#: How many observations the prediction from a shorter sequence counts for.
BACK_OFF = 1.0
#: Text in a block, and bits in the hash of a sequence; of 10^13 sequences one in a hundred would share its hash.
BLOCK_BYTES, BITS = 8 << 20, 50
_CUT = np.uint64(64 - BITS)
_SUMS = ("words", "tokens", "good_tokens")


def _grams(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequences of each length that end at each word, the text of each word, and its place there.

    Single words have odd hashes and longer sequences even ones. Where a text has too few
    words before, the longest sequence that fits stands again.
    """
    grams, sizes = [np.zeros((ORDER, 0), np.uint64)], [np.zeros(0, np.int64)]
    for piece in W.pieces(iter(docs.combine_chunks().to_batches()), "text"):
        found = W.split(piece.column("text"), W.SPACED_LOWER)
        words, own = W.hashes(found), np.diff(found.first)
        place = np.arange(len(words)) - np.repeat(found.first[:-1], own)
        rows = [(words >> _CUT) | np.uint64(1)]
        for n in range(2, ORDER + 1):
            rows.append(rows[-1].copy())
            fits = np.flatnonzero(place >= n - 1)
            rows[-1][fits] = (W.shingles(words, n, seed=n)[fits - n + 1] >> _CUT) & ~np.uint64(1)
        grams.append(np.stack(rows))
        sizes.append(own)
    lengths = np.concatenate(sizes)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    return np.concatenate(grams, axis=1), doc, np.arange(len(doc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _each(place: np.ndarray) -> np.ndarray:
    """Marks the sequences that are as long as their row says."""
    return place >= np.arange(ORDER)[:, None]


def _wanted(docs: pa.Table, ids: pa.ChunkedArray) -> np.ndarray:
    return pa.compute.is_in(docs.column("id"), value_set=ids.combine_chunks().drop_null()).to_numpy()


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, first bytes first, compressed; the first byte says how many."""
    width = -(-int(values.max(initial=1)).bit_length() // 8)
    digits = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + zstandard.compress(digits, 1)


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    out = []
    for raw in column.to_pylist():
        digits = np.frombuffer(zstandard.decompress(raw[1:]), np.uint8).reshape(raw[0], -1).T
        out.append(np.zeros((len(digits), 8), np.uint8))
        out[-1][:, : raw[0]] = digits
    return [x.reshape(-1).view("<i8") for x in out]


def _count(shards: int):
    """A function that gives the sequences of a block, a row for every shard, with their counts in all texts and in target texts."""

    def count(docs: pa.Table, target: pa.Table) -> pa.Table:
        grams, doc, place = _grams(docs)
        fits = _each(place)
        keys, seen = np.unique(grams[fits], return_counts=True)
        some, counts = np.unique(grams[fits & _wanted(docs, target.column("id"))[doc]], return_counts=True)
        good = np.zeros(len(keys), np.int64)
        good[np.searchsorted(keys, some)] = counts
        ends = np.searchsorted((keys >> np.uint64(BITS - 32)) * np.uint64(shards) >> np.uint64(32), np.arange(1, shards, dtype=np.uint64))
        own = np.split(keys, ends)
        steps = [np.diff(x, prepend=x[:1]) for x in own]
        cut = [pa.array([_packed(x) for x in parts], pa.binary()) for parts in (steps, np.split(seen, ends), np.split(good, ends))]
        start = [int(x[0]) if len(x) else 0 for x in own]
        block = docs.column("block")[0].as_py() if docs.num_rows else None
        out = pa.table([pa.array([block] * shards, pa.int64()), pa.array(np.arange(shards)), pa.array(start, pa.int64()), *cut], ["block", "shard", "start", "steps", "seen", "good"])
        return out if docs.num_rows else out.slice(0, 0)

    return count


def _total(parts: pa.Table) -> pa.Table:
    """The totals of a shard's sequences for each block, in the order in which the block sent them.

    Each row also has the shard's numbers of distinct words, words, and words in target texts.
    """
    grams = [start + np.cumsum(x) for start, x in zip(parts.column("start").to_pylist(), _unpacked(parts.column("steps")))]
    keys, which = np.unique(np.concatenate(grams), return_inverse=True)
    ends, single = np.cumsum([len(x) for x in grams])[:-1], keys & 1 == 1
    out, sums = [], [int(single.sum())]
    for name in ("seen", "good"):
        total = np.bincount(which, np.concatenate(_unpacked(parts.column(name))), minlength=len(keys)).astype(np.int64)
        sums.append(int(total[single].sum()))
        out.append(pa.array([_packed(x) for x in np.split(total[which], ends)], pa.binary()))
    return pa.table([parts.column("block"), parts.column("shard"), *out, *(pa.array([x] * len(grams), pa.int64()) for x in sums)], ["block", "shard", "seen", "good", *_SUMS])


def _losses(seen: np.ndarray, size: np.ndarray, vocabulary: int, place: np.ndarray) -> np.ndarray:
    """Bits for each word, given how often its sequences stand in the other texts and how many words those have."""
    chance = (seen[0] + BACK_OFF / max(1, vocabulary)) / (size + BACK_OFF)
    for n in range(1, ORDER):
        at = np.flatnonzero(place >= n)
        chance[at] = (seen[n, at] + BACK_OFF * chance[at]) / (seen[n - 1, at - 1] + BACK_OFF)
    return -np.log2(chance)


def _score(docs: pa.Table, model: pa.Table) -> pa.Table:
    """The rows of ``model`` are the totals of the block's sequences from every shard, and target keys."""
    grams, doc, place = _grams(docs)
    sizes = np.bincount(doc, minlength=docs.num_rows)
    parts = model.filter(pa.compute.is_valid(model.column("shard"))).sort_by("shard")
    total = [np.concatenate([np.zeros(0, np.int64), *_unpacked(parts.column(name))]) for name in ("seen", "good")]
    vocabulary, tokens, good_tokens = (pa.compute.sum(parts.column(name)).as_py() or 0 for name in _SUMS)
    keys, at = np.unique(grams, return_inverse=True)
    at = at.reshape(grams.shape)
    _, pair, own = np.unique(np.where(_each(place), at, len(keys)) + doc * (len(keys) + 1), return_inverse=True, return_counts=True)
    own = own[pair].reshape(grams.shape)
    wanted, means = _wanted(docs, model.column("id"))[doc].astype(np.int64), []
    for count, size, member in ((total[0], tokens, np.ones(len(doc), np.int64)), (total[1], good_tokens, wanted)):
        bits = _losses(count[at] - own * member, size - sizes[doc] * member, vocabulary, place)
        means.append(np.bincount(doc, bits, minlength=len(sizes)) / np.where(sizes, sizes, np.nan))
    values = [pa.array(x, pa.float64(), from_pandas=True) for x in (*means, means[0] - means[1])]
    return pa.table([docs.column("id"), pa.array(sizes, pa.int64()), *values], ["id", "tokens", "background_loss", "target_loss", "score"])


def score(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document: tokens, both losses in bits a token, and their difference; ``target`` holds keys."""
    kind = docs.schema[key].dataType.simpleString()
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).select("*", block)
    wanted = target.select(F.col(key).alias("id")).distinct().select("*", block)
    counts = docs.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(_count(blocks), "block long, shard long, start long, steps binary, seen binary, good binary")
    totals = counts.groupBy("shard").applyInArrow(_total, "block long, shard long, seen binary, good binary, " + ", ".join(f"{name} long" for name in _SUMS))
    model = totals.unionByName(wanted, allowMissingColumns=True)
    return docs.groupBy("block").cogroup(model.groupBy("block")).applyInArrow(
        _score, f"id {kind}, tokens long, background_loss double, target_loss double, score double"
    ).withColumnRenamed("id", key)
