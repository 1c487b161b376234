import hashlib
import random
import re

import pytest

from raterollup.llm import warc


def brute(rows):
    held = {}
    for key, _, html in rows:
        html = html or ""
        if len(html.encode()) >= 1000:
            held[html] = max(held.get(html, key), key)
    out = []
    for key, _, html in rows:
        raw, holder = (html or "").encode(), held.get(html or "", key)
        out.append((key, len(raw), hashlib.sha1(raw).hexdigest(), "response" if holder == key else "revisit", None if holder == key else holder))
    return sorted(out, key=str)


def test_round_trip(spark, scratch, prose):
    copy, inner = prose(400), "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n"
    html = [None, "", "é" * 700, copy, copy, copy, "short", "short", inner, inner * 50, "WARC/1.0\r\n", "\r\n\r\n", "WWARC/1.0\r\nWARC/1.0", prose(60_000)]
    html += [prose(i) for i in range(40)]
    rows = [(i, None if i % 7 == 0 else f"http://a.example/{i} \r\nX: y", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as id").repartition(3)
    warc.write(pages, f"{scratch}/archive")
    got = [tuple(r) for r in warc.read(spark, f"{scratch}/archive").collect()]
    assert sorted(got, key=str) == brute(rows)


def test_null_keys_keep_their_records(spark, scratch, prose):
    copy = prose(400)
    rows = [(1, "u", "one"), (None, "u", "none"), (None, None, copy), (2, "u", copy), (3, "u", copy), (4, "u", "four")]
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch}/archive")
    got = sorted(((r.id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read(spark, f"{scratch}/archive").collect()), key=str)
    size = len(copy)
    assert got == sorted([(1, 3, "response", None), (None, 4, "response", None), (None, size, "response", None), (2, size, "revisit", 3), (3, size, "response", None), (4, 4, "response", None)], key=str)


def test_splits_inside_records(spark, scratch, prose):
    rows = [(i, "u", prose(300) + ("WARC/1.0\r\nContent-Length: 1\r\n\r\n" + prose(100)) * (i % 3)) for i in range(30)]
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch}/archive")
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    try:
        got = [tuple(r) for r in warc.read(spark, f"{scratch}/archive").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert sorted(got, key=str) == brute(rows)


def test_empty_table_and_damaged_archive(spark, scratch):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(9)], "page_id long, url string, html string").orderBy("page_id").coalesce(1)
    warc.write(pages.limit(0), f"{scratch}/none")
    assert warc.read(spark, f"{scratch}/none").count() == 0
    warc.write(pages, f"{scratch}/archive")
    text = "".join(r.value for r in spark.read.text(f"{scratch}/archive", wholetext=True).collect())
    order = [int(x) for x in re.findall(r"\r\n\r\npage (\d)", text)]
    at = text.index(f"page {order[5]}")
    spark.createDataFrame([(text[:at] + "!" + text[at:],)], "value string").coalesce(1).write.option("lineSep", "\n").text(f"{scratch}/damaged")
    assert sorted(r.id for r in warc.read(spark, f"{scratch}/damaged").collect()) == sorted(order[:6])


@pytest.mark.parametrize("n", [1, 2, 5, 64])
def test_chain_stops_at_the_first_gap(spark, n):
    links = [("f", 10 * i, 10 * i + (10 if i != n - 1 else 7)) for i in range(n + 3)] + [("g", 5, 10)]
    got = warc.reachable(spark.createDataFrame(links, "file string, at long, next long")).collect()
    assert sorted(r.at for r in got) == [10 * i for i in range(n)] and {r.file for r in got} == {"f"}


@pytest.mark.parametrize("seed", range(3))
def test_chain_equals_a_walk_from_the_start(spark, seed):
    dice, want, links = random.Random(seed), set(), []
    for file in "fgh":
        places = sorted(dice.sample(range(1, 400), 80))
        ahead = {at: dice.choice((places + [999])[k : k + 3]) if dice.random() < 0.98 else None for k, at in enumerate([0, *places])}
        links += [(file, at, to) for at, to in ahead.items()]
        at = 0
        while at in ahead:
            want.add((file, at))
            at = ahead[at]
    got = warc.reachable(spark.createDataFrame(links, "file string, at long, next long")).collect()
    assert {(r.file, r.at) for r in got} == want and len(got) == len(want)
