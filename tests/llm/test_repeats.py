import re

import pytest

from raterollup.llm import repeats


def brute(rows, length):
    split = {key: re.findall(r"[^\x20\x09-\x0D]+", text or "") for key, text in rows}
    first = {}
    for key in sorted(split):
        for i in range(len(split[key]) - length + 1):
            first.setdefault(tuple(split[key][i : i + length]), key)
    out = []
    for key, words in split.items():
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i : i + length])] < key:
                gone.update(range(i, i + length))
        out.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("length", [13, 4])
def test_against_every_window(spark, rng, prose, length):
    common = [prose(k) for k in (4, 12, 13, 14, 30, 80)]
    texts = [None, "", "\n", "a " * 12, "a " * 13, "b a " + "a " * 40, common[5], common[5].replace(" ", "\n\t"), "tail " * 20_000]
    texts += ["\n".join(rng.choice(common) if rng.random() < 0.3 else prose(rng.randint(1, 25)) for _ in range(rng.randint(1, 12))) for _ in range(80)]
    texts += texts[20:30]
    rng.shuffle(texts)
    rows = [(5 * i - 40, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as id", "'x' as starts", "1 as cut").repartition(4)
    found = repeats.repeats(docs, length)
    got = repeats.cut(docs, found, length).select("doc_id", "id", "starts", "text", "cut.n_words", "cut.n_removed", "cut.text").collect()
    assert sorted((r[0], r[4], r[5], " ".join(re.findall(r"[^\x20\x09-\x0D]+", r[6] or ""))) for r in got) == brute(rows, length)
    assert all(r[3] == r[6] for r in got if not r[5]) and all((r[1], r[2]) == (0, "x") for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.cut(docs, repeats.repeats(docs)).count() == 0


def test_texts_without_repeats_stay_out_of_python(spark):
    docs = spark.createDataFrame([(1, "one  text"), (2, None), (None, " and another one ")], "doc_id long, text string")
    found = spark.createDataFrame([], "id long, starts array<int>")
    frame = repeats.cut(docs, found)
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Union") < plan.index("EvalPython")  # one side of the union only
    assert {(r.doc_id, r.cut.text, r.cut.n_words, r.cut.n_removed) for r in frame.collect()} == {(1, "one  text", 2, 0), (2, None, 0, 0), (None, " and another one ", 3, 0)}
