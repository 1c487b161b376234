import math

import numpy as np
import pytest

from raterollup.llm import search


def brute(docs, queries, k):
    split = [(key, (text or "").encode().lower().split()) for key, text in docs]
    mean, out = sum(len(w) for _, w in split) / len(split), []
    for name, text in queries:
        terms, scored = set((text or "").encode().lower().split()), []
        idf = {t: math.log(1 + (len(split) - (n := sum(t in w for _, w in split)) + 0.5) / (n + 0.5)) for t in terms}
        for key, words in split:
            score = sum(idf[t] * c * 2.2 / (c + 1.2 * (0.25 + 0.75 * len(words) / mean)) for t in terms if (c := words.count(t)))
            if score:
                scored.append((-round(score, 6), key))
        out += [(name, rank + 1, key, -s) for rank, (s, key) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_against_every_document(spark, prose, rng, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "BATCH_BYTES", 2000)
    monkeypatch.setattr(search, "SHARE", 0.3)
    rows = [(i, prose(rng.randint(0, 40), ("ka", "lo", "mi"))) for i in range(200)] + [(300, None), (301, ""), (302, "ka lo"), (303, "ka lo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score").repartition(3)
    got = search.top(docs, docs.where("doc_id % 10 = 0 or doc_id > 299"), 5).collect()
    assert sorted((r[0], r[1], r[2], pytest.approx(r[3], abs=1e-5)) for r in got) == brute(rows, [r for r in rows if r[0] % 10 == 0 or r[0] > 299], 5)
    assert search.top(docs, docs.limit(0)).count() == 0


def test_limits_and_pivots_lose_nothing(rng):
    """A shard's search with any limit gives what scoring every document gives."""
    doc, word = np.divmod(np.array(sorted(rng.sample(range(300 * 50), 3000))), 50)
    score = np.array([rng.random() * (1 + 9 * (w % 7 == 0)) for w in word])
    shard = search.Shard(doc, word * 2, score, 300)
    for _ in range(50):
        terms = np.array(sorted(rng.sample(range(101), rng.randint(1, 30))))
        every = np.bincount(doc, score * np.isin(word * 2, terms), minlength=300)
        for limit in (0, float(np.sort(every)[-5]), float(every.max()) + 1):
            docs, scores = shard.search(terms, limit)
            assert docs.tolist() == np.flatnonzero(every >= max(limit - 1e-9, 1e-12)).tolist() and np.allclose(scores, every[docs])


def test_findings_do_not_grow_with_tasks(spark, prose, rng, monkeypatch):
    """In rounds every document is searched once, and a query's findings stay few however many tasks share the documents."""
    monkeypatch.setattr(search, "SHARE", 0.25)
    monkeypatch.setattr(search, "FIRST", 40)
    written = []

    class Counted(search.sift.Tables):
        def __call__(self, df):
            out = super().__call__(df)
            written.append(out.count() if "score" in out.columns else 0)
            return out

    monkeypatch.setattr(search.sift, "Tables", Counted)
    rows = [(i, prose(rng.randint(5, 40), ("ka", "lo", "mi"))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(60)
    got = search.top(docs, docs.where("doc_id % 60 = 0"), 5).collect()
    assert sorted((r[0], r[1], r[2], pytest.approx(r[3], abs=1e-5)) for r in got) == brute(rows, rows[::60], 5)
    assert sum(written) < 10 * 5 * 20  # ten queries; without limits each of the 60 tasks would find five documents for each


def test_odd_tables(spark, prose):
    long = prose(20_000)
    rows, queries = [(1, "ka lo mi"), (2, "ka lo"), (2, "ka lo"), (3, long), (4, None)], [(9, "lo KA"), (8, long), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame(queries + queries[:1], "doc_id long, text string")
    found = search.top(docs, asked, 3)
    assert sorted((r[0], r[1], r[2], pytest.approx(r[3], abs=1e-5)) for r in found.collect()) == brute(rows, queries, 3)
    assert search.top(docs.limit(0), asked).count() == 0
