import pytest

from raterollup.llm import jaccard, sift


def brute(rows, n, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("small", [1, 24])
def test_groups_against_every_pair(spark, rng, prose, small):
    texts = [None, "", " \t\n", "one", "One", "one two three", "one two", "wide " * 30_000]
    shared = prose(30)
    for size in (12, 40, 150):
        for _ in range(3):
            base = prose(size).split()
            for _ in range(9):  # copies that drift apart, so that groups are chains
                texts += [" ".join(base), " ".join(base[rng.randint(0, 2) :])]
                base[rng.randrange(len(base))] = prose(1)
    texts += [f"{prose(12)} {shared}" for _ in range(30)] + [prose(5) for _ in range(20)]
    rng.shuffle(texts)
    rows = [(3 * i + 1, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as id", "'x' as component").repartition(5)
    got = jaccard.near_duplicates(docs, n=4, percent=85, small=small).collect()
    assert sorted(map(tuple, got)) == brute(rows, 4, 85)


def test_later_regions_differ_by_their_early_points(spark):
    rows = [(region, i, i == region) for region in (1, 2) for i in (1, 2, 3)]
    regions = spark.createDataFrame(rows + rows[:1], "region long, id long, early boolean")
    assert sorted((r.region, r.id, r.early) for r in jaccard._crowded(regions).collect()) == rows
    assert {r.region for r in jaccard._crowded(regions.distinct(), first=True).collect()} == {1}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(4, "a b c d e f g"), (4, "a b c d e f g"), (2, "a b c d e f g"), (None, "a b c d e f g")], "doc_id long, text string")
    assert sorted(tuple(r)[1:] for r in jaccard.near_duplicates(docs).collect()) == [(3, 2)] * 4
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_counters_add_up_without_more_workers(spark, prose, monkeypatch):
    tasks = jaccard.ADDED**2 + 1
    docs = spark.range(0, 200, 1, tasks).selectExpr(f"'{prose(30)}' AS text")

    def unwanted(self):
        raise AssertionError("functions on an RDD start Python workers beside those of the DataFrame")

    monkeypatch.setattr(type(docs), "rdd", property(unwanted))
    counts = jaccard._rarity(docs, 5, sift.Tables(spark, "test"))
    assert counts.sum() == 200 * 30 - tasks * 4  # a task's last four words begin no shingle
