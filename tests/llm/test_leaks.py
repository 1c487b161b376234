from raterollup.llm import leaks


def test_planted_items(spark, prose):
    items = [(i, prose(20 + i)) for i in range(20)] + [(90, "too few words"), (91, None), (92, prose(40)), (92, None)]
    text = dict(reversed(items))
    text[92] = items[-2][1]
    near = text[19].split()
    near[1] = "changed"
    rows = [(i, prose(200)) for i in range(40)]
    rows += [(100 + i, f"{prose(i)} {text[i].upper()}!\n{prose(30)}") for i in range(20)]
    rows += [(200, " ".join(near)), (201, text[3]), (201, text[3]), (202, " ".join(text[5].split()[:12])), (203, None), (204, ""), (205, "too few words"), (206, text[92] * 2 + " x" * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as item", "3 as size").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in leaks.find(docs, bench).collect()}
    assert set(got) == {(100 + i, i) for i in range(20)} | {(200, 19), (201, 3), (206, 92)}
    assert all(got[100 + i, i].first_word == i and got[100 + i, i].last_word == 2 * i + 19 and got[100 + i, i].similarity == 1 for i in range(20))
    assert 0.8 <= got[200, 19].similarity < 1
    assert leaks.find(docs.limit(0), bench).count() == leaks.find(docs, bench.limit(0)).count() == 0


def test_items_that_share_an_id_or_have_none(spark, prose):
    one, two, three = prose(30), prose(30), prose(30)
    docs = spark.createDataFrame([(1, one), (2, f"x {two}"), (3, f"{three} y"), (None, one)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, one), (7, two), (7, two), (None, three)], "item_id long, text string")
    found = leaks.find(docs, bench).select("doc_id", "item_id", "similarity").collect()
    assert {tuple(r) for r in found} == {(1, 7, 1.0), (2, 7, 1.0), (3, None, 1.0)} and len(found) == 3


def test_recall_against_all_windows(spark, prose, rng):
    """Items with a few changed words, every window of which is compared."""
    items = {i: prose(rng.randint(25, 70)).split() for i in range(60)}
    texts = {}
    for i, words in items.items():
        for k in range(4):
            copy = list(words)
            for at in rng.sample(range(len(copy)), k):
                copy[at] = prose(1)
            texts[4 * i + k] = prose(rng.randint(0, 9)).split() + copy + prose(5).split()

    def weights(words):
        return {tuple(words[i : i + 5]): len("".join(words[i : i + 5])) for i in range(len(words) - 4)}

    def similar(one, two):
        return sum(w for x, w in one.items() if x in two) / sum((one | two).values())

    wanted = set()
    for name, text in texts.items():
        item = items[name // 4]
        windows = (text[at : at + len(item)] for at in range(len(text) - len(item) + 1))
        if max(similar(weights(item), weights(w)) for w in windows) >= 0.8:
            wanted.add((name, name // 4))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find(docs, bench).collect()}
    assert len(wanted) > 80 and found <= wanted and len(found) >= 0.95 * len(wanted), (len(found), len(wanted))
