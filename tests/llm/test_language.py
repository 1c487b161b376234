import pyspark.sql.functions as F

from raterollup.llm import language


def test_held_out_accuracy_and_odd_texts(spark, prose):
    # Two invented languages, told apart by their syllables.
    kinds = {"aa": ("ka", "lo", "mi", "ter"), "bb": ("sch", "un", "ge", "ver")}
    rows = [(i, prose(60, kinds[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn(docs.where("doc_id < 80"))
    assert sorted(learned) == ["aa", "bb"]
    found = docs.where("doc_id >= 80").select("lang", language.identify(F.col("text"), learned).alias("r")).select("lang", "r.*").collect()
    assert len(found) == 40 and all(r.lang == r.lang_pred and r.accepted and 0 <= r.score <= 1 for r in found)

    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "ka" * 100_000), (5, "q")], "k int, text string")
    got = {r.k: r for r in odd.select("k", language.identify(F.col("text"), learned).alias("r")).select("k", "r.*").collect()}
    assert [got[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and not any(got[k].accepted or got[k].score for k in (1, 2, 3))
    assert got[4].lang_pred == "aa" and not got[5].accepted and got[5].lang_pred in learned


def test_long_texts_are_accepted_like_short_ones(spark, prose, rng):
    # Two invented languages of 3000 words each, in texts of several MB.
    words = {"aa": prose(3000).split(), "bb": prose(3000, ("sch", "un", "ge", "ver", "ich", "ab", "zu", "ei")).split()}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    docs = spark.createDataFrame([(text(lang, 60), lang) for lang in ["aa", "bb"] * 100], "text string, lang string")
    long = spark.createDataFrame([(text(lang, 500_000), lang) for lang in words], "text string, lang string")
    found = long.select("lang", language.identify(F.col("text"), language.learn(docs)).alias("r")).select("lang", "r.*").collect()
    assert all(r.lang == r.lang_pred and r.accepted for r in found)


def test_copies_are_learned_once(spark):
    docs = spark.createDataFrame([(f"text {i % 5}", "aa") for i in range(100)], "text string, lang string")
    assert sorted(language.learn(docs, texts_per_language=5)["aa"].split(b"\n")) == [b"text %d" % i for i in range(5)]


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    learned = language.learn(docs)
    assert learned == {}
    assert docs.select(language.identify(F.col("text"), learned).alias("r")).first().r.lang_pred == "und"
    assert docs.limit(0).select(language.identify(F.col("text"), learned)).count() == 0
