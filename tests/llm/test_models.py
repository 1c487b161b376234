import math
from collections import Counter

import pytest

from raterollup.llm import contrast, resample


def corpus(spark, prose):
    """Good texts and texts of other syllables, half of the good ones named as target."""
    good = [(i, prose(80)) for i in range(100)]
    bad = [(i, prose(80, ("zu", "xi", "ter", "on"))) for i in range(100, 200)]
    odd = [(200, None), (201, ""), (202, "ka " * 50_000), (203, "same"), (203, "same")]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string").selectExpr("*", "1 as id", "2 as weight", "3 as block").repartition(3)
    return docs, docs.where("doc_id < 100 and doc_id % 2 = 0").select("doc_id")


def test_loss_difference_tells_held_out_texts(spark, prose):
    docs, target = corpus(spark, prose)
    rows = contrast.score(docs, target).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == 205 and got[200].score is None and got[201].tokens == 0
    held = [got[i].score for i in range(1, 100, 2)]
    assert min(held) > max(got[i].score for i in range(100, 200))
    assert all(abs(r.background_loss - r.target_loss - r.score) < 1e-9 for r in rows if r.tokens)
    assert all(r.target_loss > 0 for r in contrast.score(docs, target.limit(0)).where("tokens > 0").collect())
    assert contrast.score(docs.limit(0), target).count() == 0


def test_loss_difference_sees_which_words_follow_each_other(spark, rng):
    words = [f"mmmmm{x}mmmmm" for x in "abcdefghij"]  # only the middle differs, so no short run of letters spans two words
    ordered = [(i, " ".join((words * 9)[i % 10 : i % 10 + 80])) for i in range(40)]
    mixed = [(i, " ".join(rng.sample(words * 8, 80))) for i in range(40, 80)]
    docs = spark.createDataFrame(ordered + mixed, "doc_id long, text string")
    got = {r.doc_id: r.score for r in contrast.score(docs, docs.where("doc_id < 20").select("doc_id")).collect()}
    assert min(got[i] for i in range(20, 40)) > max(got[i] for i in range(40, 80)) + 0.5


def losses(rows, target):
    """Both losses of each text, from the words of all the other texts."""
    split, out = [(key, (text or "").lower().split()) for key, text in rows], []
    vocabulary = len({w for _, words in split for w in words})
    for i, (_, words) in enumerate(split):
        both = []
        for others in ([w for j, (_, w) in enumerate(split) if j != i], [w for j, (k, w) in enumerate(split) if j != i and k in target]):
            seen, bits = Counter(tuple(w[a : a + n]) for w in others for n in (1, 2, 3) for a in range(len(w) - n + 1)), 0
            for at in range(len(words)):
                p = (seen[(words[at],)] + 1 / vocabulary) / (sum(map(len, others)) + 1)
                for n in range(1, min(at, 2) + 1):
                    p = (seen[tuple(words[at - n : at + 1])] + p) / (seen[tuple(words[at - n : at])] + 1)
                bits -= math.log2(p)
            both.append(bits / len(words) if words else None)
        out.append((rows[i][0], len(words), *both))
    return sorted(out)


def test_losses_against_plain_counting(spark, prose, rng, monkeypatch):
    monkeypatch.setattr(contrast, "BLOCK_BYTES", 500)
    rows = [(i, prose(rng.randint(0, 30), ("ka", "Lo"))) for i in range(60)] + [(70, None), (71, "one"), (72, "ka lo"), (72, "ka lo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = contrast.score(docs, docs.where("doc_id % 3 = 0").select("doc_id")).collect()
    want = losses(rows, {key for key, _ in rows if key % 3 == 0})
    assert sorted(tuple(r)[:4] for r in got) == [(k, n, *(x if x is None else pytest.approx(x) for x in both)) for k, n, *both in want]


def test_resampling_prefers_the_target(spark, prose):
    docs, target = corpus(spark, prose)
    weighted = resample.weights(docs, target)
    drawn = [r.doc_id for r in resample.sample(weighted, 0.5).collect()]
    assert 100 <= len(drawn) <= 105 and sum(i < 100 for i in drawn) >= 95
    assert sorted(drawn) == sorted(r.doc_id for r in resample.sample(weighted, 0.5).collect())
    assert resample.sample(weighted, 0).count() == 0 and resample.sample(weighted, 1).count() == 205
    assert resample.sample(resample.weights(docs.limit(0), target), 0.5).count() == 0


def test_resampling_edge_is_exact_and_ties_go_by_key(spark, rng, monkeypatch):
    monkeypatch.setattr(resample, "BINS", 4)
    equal = spark.createDataFrame([(i, 1.0, 5) for i in range(10)], "doc_id long, weight double, noise long")
    assert sorted(r.doc_id for r in resample.sample(equal, 0.3).collect()) == [0, 1, 2]
    rows = [(i, rng.choice((0.0, 3.0, rng.gauss(0, 100))), i) for i in range(300)]
    weighted = spark.createDataFrame(rows, "doc_id long, weight double, noise long").repartition(3)
    ranked = sorted(resample.sample(weighted, 1).collect(), key=lambda r: -r.rank_key)
    for share in (0.01, 0.37, 0.75):
        assert {r.doc_id for r in resample.sample(weighted, share).collect()} == {r.doc_id for r in ranked[: round(share * 300)]}
