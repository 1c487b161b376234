"""The stages of corpus preparation on made-up documents, one by one and in a row."""

import os

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, cut string"
SYLLABLES = {"a": ("ka", "lo", "mi", "ter"), "b": ("schu", "ng", "ein", "zwe")}


@pytest.fixture
def texts(prose):
    """Thirty documents in each of two made-up languages."""
    return {k + 100 * (lang == "b"): (prose(80, s), lang) for lang, s in SYLLABLES.items() for k in range(30)}


def table(spark, rows):
    return spark.createDataFrame([(k, text, lang, None if text is None else len(text), "own") for k, text, lang in rows], SCHEMA)


def kept(frame):
    assert frame.columns == ["doc_id", "text", "lang", "n_chars", "cut"]
    rows = frame.collect()
    assert all(r["cut"] == "own" for r in rows)
    return sorted(r.doc_id for r in rows), {r.doc_id: r.text for r in rows}


def test_documents_without_a_language_go(spark, texts):
    rows = [(k, *v) for k, v in texts.items()] + [(500, None, "a"), (501, "", "a"), (502, "12 34 !", "b"), (0, *texts[0])]
    assert kept(pipeline.known_language(spark, table(spark, rows), ""))[0] == sorted([*texts, 0])


def test_one_of_each_group_stays(spark, texts):
    near = texts[3][0].rsplit(" ", 1)[0]
    rows = [(k, *v) for k, v in texts.items()] + [(600, near, "a"), (601, texts[3][0], "a"), (602, None, "a"), (603, "", "a"), (604, "", "a"), (3, *texts[3])]
    assert kept(pipeline.one_of_each_group(spark, table(spark, rows), ""))[0] == sorted([*texts, 3, 602, 603, 604])


def test_repeated_passages_are_cut(spark, prose, texts):
    passage = prose(60)
    rows = [(1, f"first {passage} end", "a"), (2, f"Second,  {passage} stays", "a"), (3, passage, "a"), (4, None, "a"), (5, "", "a"), (6, " odd  blanks ", "a"), (1, f"first {passage} end", "a")]
    frame = pipeline.without_repeats(spark, table(spark, rows), "")
    ids, found = kept(frame)
    assert ids == [1, 1, 2, 4, 5, 6] and found[2].split() == ["Second,", "stays"]
    assert (found[4], found[5], found[6], found[1]) == (None, "", " odd  blanks ", rows[0][1])
    assert {r.doc_id: r.n_chars for r in frame.collect()} == {k: None if t is None else len(t) for k, t in found.items()}


def test_cutting_takes_one_python_worker_a_task(spark, prose, texts):
    rows = [(k, *v) for k, v in texts.items()] + [(900, f"{prose(5)} {texts[3][0]}", "a")]
    frame = pipeline.without_repeats(spark, table(spark, rows).repartition(2), "")
    assert frame._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1


def test_documents_with_benchmark_items_go(spark, texts, tmp_path):
    item = " ".join(texts[5][0].split()[10:40])
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(k, *v) for k, v in texts.items()] + [(700, None, "a"), (701, "", "a"), (5, *texts[5])]
    assert kept(pipeline.without_benchmarks(spark, table(spark, rows), str(tmp_path)))[0] == sorted([*(k for k in texts if k != 5), 700, 701])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_the_whole_run(spark, texts, tmp_path):
    spark.createDataFrame([(1, texts[5][0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(k, *v) for k, v in texts.items()] + [(800, texts[7][0], "a"), (801, None, "a")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == sorted(k for k in texts if k != 5)
    assert len(pipeline.STAGES) == 5 and len({(r.sequence_id, r.offset) for r in found}) == len(found)
