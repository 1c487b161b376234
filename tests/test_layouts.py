"""Written tables: column order, file contents and rows that only reserved codes tell apart."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from raterollup.functions.cleaning import is_school_key
from raterollup.plans import cleaning, exports, report

# The published columns, in order.
SCHOOL = """
    LEA_STATE_NAME LEAID LEA_NAME SCHID SCH_NAME COMBOKEY JJ SCH_GRADE_G12 ALT_SCH FTE_LEO_PER_THOUSAND FTE_LEO DIRECT_CERT_FLAG
    PCT_DIRECT_CERT_LUNCH PCT_FREE_LUNCH PCT_REDUCED_PRICE_LUNCH PCT_FREE_AND_REDUCED_PRICE_LUNCH ENROLLMENT_TOTAL_NCES
    FREE_LUNCH DIRECT_CERT_LUNCH REDUCED_PRICE_LUNCH FREE_AND_REDUCED_PRICE_LUNCH REFERRALS_TOTAL_PER_THOUSAND
    REFERRALS_DISABLED_PER_THOUSAND REFERRALS_WHITE_EXCL_504_PER_THOUSAND REFERRALS_HISPANIC_EXCL_504_PER_THOUSAND
    REFERRALS_BLACK_EXCL_504_PER_THOUSAND REFERRALS_ASIAN_EXCL_504_PER_THOUSAND REFERRALS_NATIVE_EXCL_504_PER_THOUSAND
    REFERRALS_PACIFIC_EXCL_504_PER_THOUSAND REFERRALS_TWO_OR_MORE_EXCL_504_PER_THOUSAND REFERRALS_DISABLED_PCT
    REFERRALS_WHITE_EXCL_504_PCT REFERRALS_HISPANIC_EXCL_504_PCT REFERRALS_BLACK_EXCL_504_PCT REFERRALS_ASIAN_EXCL_504_PCT
    REFERRALS_NATIVE_EXCL_504_PCT REFERRALS_PACIFIC_EXCL_504_PCT REFERRALS_TWO_OR_MORE_EXCL_504_PCT
    ENROLLMENT_TOTAL_NCES_PER_THOUSAND ENROLLMENT_DISABLED_PER_THOUSAND ENROLLMENT_WHITE_PER_THOUSAND
    ENROLLMENT_HISPANIC_PER_THOUSAND ENROLLMENT_BLACK_PER_THOUSAND ENROLLMENT_ASIAN_PER_THOUSAND ENROLLMENT_NATIVE_PER_THOUSAND
    ENROLLMENT_PACIFIC_PER_THOUSAND ENROLLMENT_TWO_OR_MORE_PER_THOUSAND ENROLLMENT_TOTAL ENROLLMENT_DISABLED ENROLLMENT_WHITE
    ENROLLMENT_HISPANIC ENROLLMENT_BLACK ENROLLMENT_ASIAN ENROLLMENT_NATIVE ENROLLMENT_PACIFIC ENROLLMENT_TWO_OR_MORE
    ENROLLMENT_WHITE_EXCL_504 ENROLLMENT_HISPANIC_EXCL_504 ENROLLMENT_BLACK_EXCL_504 ENROLLMENT_ASIAN_EXCL_504
    ENROLLMENT_NATIVE_EXCL_504 ENROLLMENT_PACIFIC_EXCL_504 ENROLLMENT_TWO_OR_MORE_EXCL_504
    PCT_DIFF_REFERRALS_DISABLED_PER_THOUSAND PCT_DIFF_REFERRALS_WHITE_EXCL_504_PER_THOUSAND
    PCT_DIFF_REFERRALS_HISPANIC_EXCL_504_PER_THOUSAND PCT_DIFF_REFERRALS_BLACK_EXCL_504_PER_THOUSAND
    PCT_DIFF_REFERRALS_ASIAN_EXCL_504_PER_THOUSAND PCT_DIFF_REFERRALS_NATIVE_EXCL_504_PER_THOUSAND
    PCT_DIFF_REFERRALS_PACIFIC_EXCL_504_PER_THOUSAND PCT_DIFF_REFERRALS_TWO_OR_MORE_EXCL_504_PER_THOUSAND REFERRALS_TOTAL
    REFERRALS_DISABLED REFERRALS_WHITE_EXCL_504 REFERRALS_HISPANIC_EXCL_504 REFERRALS_BLACK_EXCL_504 REFERRALS_ASIAN_EXCL_504
    REFERRALS_NATIVE_EXCL_504 REFERRALS_PACIFIC_EXCL_504 REFERRALS_TWO_OR_MORE_EXCL_504 PCT_ENROLLMENT_DISABLED
    PCT_ENROLLMENT_WHITE PCT_ENROLLMENT_HISPANIC PCT_ENROLLMENT_BLACK PCT_ENROLLMENT_ASIAN PCT_ENROLLMENT_NATIVE
    PCT_ENROLLMENT_PACIFIC PCT_ENROLLMENT_TWO_OR_MORE
""".split()
LEVEL = """
    REFERRALS_TOTAL_PER_THOUSAND REFERRALS_DISABLED_PER_THOUSAND REFERRALS_WHITE_EXCL_504_PER_THOUSAND
    REFERRALS_HISPANIC_EXCL_504_PER_THOUSAND REFERRALS_BLACK_EXCL_504_PER_THOUSAND REFERRALS_ASIAN_EXCL_504_PER_THOUSAND
    REFERRALS_NATIVE_EXCL_504_PER_THOUSAND REFERRALS_PACIFIC_EXCL_504_PER_THOUSAND REFERRALS_TWO_OR_MORE_EXCL_504_PER_THOUSAND
    REFERRALS_DISABLED_PCT REFERRALS_WHITE_EXCL_504_PCT REFERRALS_HISPANIC_EXCL_504_PCT REFERRALS_BLACK_EXCL_504_PCT
    REFERRALS_ASIAN_EXCL_504_PCT REFERRALS_NATIVE_EXCL_504_PCT REFERRALS_PACIFIC_EXCL_504_PCT REFERRALS_TWO_OR_MORE_EXCL_504_PCT
    ENROLLMENT_ALT_SCHOOLS_PER_THOUSAND ENROLLMENT_TOTAL_NCES_PER_THOUSAND ENROLLMENT_DISABLED_PER_THOUSAND
    ENROLLMENT_WHITE_PER_THOUSAND ENROLLMENT_HISPANIC_PER_THOUSAND ENROLLMENT_BLACK_PER_THOUSAND ENROLLMENT_ASIAN_PER_THOUSAND
    ENROLLMENT_NATIVE_PER_THOUSAND ENROLLMENT_PACIFIC_PER_THOUSAND ENROLLMENT_TWO_OR_MORE_PER_THOUSAND
    ENROLLMENT_WHITE_EXCL_504_PER_THOUSAND ENROLLMENT_HISPANIC_EXCL_504_PER_THOUSAND ENROLLMENT_BLACK_EXCL_504_PER_THOUSAND
    ENROLLMENT_ASIAN_EXCL_504_PER_THOUSAND ENROLLMENT_NATIVE_EXCL_504_PER_THOUSAND ENROLLMENT_PACIFIC_EXCL_504_PER_THOUSAND
    ENROLLMENT_TWO_OR_MORE_EXCL_504_PER_THOUSAND PCT_ENROLLMENT_ALT_SCHOOLS PCT_DIFF_REFERRALS_DISABLED_PER_THOUSAND
    PCT_DIFF_REFERRALS_WHITE_EXCL_504_PER_THOUSAND PCT_DIFF_REFERRALS_HISPANIC_EXCL_504_PER_THOUSAND
    PCT_DIFF_REFERRALS_BLACK_EXCL_504_PER_THOUSAND PCT_DIFF_REFERRALS_ASIAN_EXCL_504_PER_THOUSAND
    PCT_DIFF_REFERRALS_NATIVE_EXCL_504_PER_THOUSAND PCT_DIFF_REFERRALS_PACIFIC_EXCL_504_PER_THOUSAND
    PCT_DIFF_REFERRALS_TWO_OR_MORE_EXCL_504_PER_THOUSAND PCT_ENROLLMENT_DISABLED PCT_ENROLLMENT_WHITE PCT_ENROLLMENT_HISPANIC
    PCT_ENROLLMENT_BLACK PCT_ENROLLMENT_ASIAN PCT_ENROLLMENT_NATIVE PCT_ENROLLMENT_PACIFIC PCT_ENROLLMENT_TWO_OR_MORE
    REFERRALS_TOTAL REFERRALS_DISABLED REFERRALS_WHITE_EXCL_504 REFERRALS_HISPANIC_EXCL_504 REFERRALS_BLACK_EXCL_504
    REFERRALS_ASIAN_EXCL_504 REFERRALS_NATIVE_EXCL_504 REFERRALS_PACIFIC_EXCL_504 REFERRALS_TWO_OR_MORE_EXCL_504
    ENROLLMENT_ALT_SCHOOLS ENROLLMENT_TOTAL_NCES ENROLLMENT_TOTAL ENROLLMENT_DISABLED ENROLLMENT_WHITE ENROLLMENT_HISPANIC
    ENROLLMENT_BLACK ENROLLMENT_ASIAN ENROLLMENT_NATIVE ENROLLMENT_PACIFIC ENROLLMENT_TWO_OR_MORE ENROLLMENT_WHITE_EXCL_504
    ENROLLMENT_HISPANIC_EXCL_504 ENROLLMENT_BLACK_EXCL_504 ENROLLMENT_ASIAN_EXCL_504 ENROLLMENT_NATIVE_EXCL_504
    ENROLLMENT_PACIFIC_EXCL_504 ENROLLMENT_TWO_OR_MORE_EXCL_504 ALT_SCH FTE_LEO FTE_LEO_PER_THOUSAND FREE_LUNCH DIRECT_CERT_LUNCH
    REDUCED_PRICE_LUNCH FREE_AND_REDUCED_PRICE_LUNCH PCT_DIRECT_CERT_LUNCH PCT_FREE_LUNCH PCT_REDUCED_PRICE_LUNCH
    PCT_FREE_AND_REDUCED_PRICE_LUNCH
""".split()


def test_level_tables_as_written(spark, small_dir, scratch):
    summary = {r["output"]: r for r in exports.level_tables_export(spark, small_dir, scratch).collect()}
    keys = {"national": [], "state": ["LEA_STATE_NAME"], "district": ["LEAID", "LEA_STATE_NAME", "LEA_NAME"]}
    headers = {"school": SCHOOL} | {name: own + LEVEL for name, own in keys.items()}
    assert {k: spark.read.parquet(r["path"]).columns for k, r in summary.items()} == headers
    for row in summary.values():
        table, text = spark.read.parquet(row["path"]), spark.read.option("header", True).csv(row["path"] + "_csv")
        assert table.columns == text.columns and table.count() == text.count() == row["rows"]


def test_referral_conflicts_in_reserved_codes(spark, small_dir, scratch):
    rows = spark.read.parquet(f"{small_dir}/referrals_arrests.parquet").limit(1)
    count = next(c for c in rows.columns if c.startswith("TOT_"))
    zero, code = rows.withColumn(count, F.lit(0.0)), rows.withColumn(count, F.lit(-9.0))
    zero.union(code).union(code).write.parquet(f"{scratch}/referrals_arrests.parquet")
    assert cleaning.referrals_clean(spark, scratch, f"{scratch}/out").count() == 2
    conflicts = spark.read.parquet(f"{scratch}/out/referrals_clean/*/quarantine_conflicting_keys")
    assert [r["n_rows"] for r in conflicts.collect()] == [2]


def test_key_with_line_break_is_malformed(spark):
    keys = spark.createDataFrame([("010000500870",), ("010000500870\n",)], "k string")
    assert [r[0] for r in keys.select(is_school_key(F.col("k"))).collect()] == [True, False]


def test_every_output_of_the_full_run_can_be_opened(spark, small_dir, scratch):
    outputs = report.discipline_report_run(spark, small_dir, scratch).collect()
    assert {"school_disproportion_share", "lunch_share_coverage", "alt_school_totals"} <= {r["output"] for r in outputs}
    for r in outputs:
        assert spark.read.parquet(r["path"]).count() == r["rows"], r["output"]


def test_a_stopped_run_is_continued(spark, small_dir, scratch, monkeypatch):
    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(exports, "write_csv", stop)
        with pytest.raises(Stopped):
            exports.level_tables_export(spark, small_dir, scratch)
    (run,) = Path(scratch, "level_tables_export").iterdir()
    finished = {p: p.stat().st_mtime_ns for p in run.rglob("*.parquet") if p.is_file()}
    assert {p.relative_to(run).parts[0] for p in finished} == {"_work", "school"}
    Path(run, "state").mkdir()  # what a task that broke off may leave
    Path(run, "state", "part-0.parquet").write_text("broken off")
    summary = {r["output"]: r for r in exports.level_tables_export(spark, small_dir, str(run)).collect()}
    assert {p: p.stat().st_mtime_ns for p in finished} == finished
    fresh = {r["output"]: r for r in exports.level_tables_export(spark, small_dir, f"{scratch}/other").collect()}
    for name in ("school", "national", "state", "district"):
        one, two = (spark.read.parquet(x[name]["path"]) for x in (summary, fresh))
        assert summary[name]["path"].startswith(f"file://{run}/{name}") and one.count() == two.count() == summary[name]["rows"]
        assert one.exceptAll(two).isEmpty()
    assert exports.level_tables_export(spark, small_dir, str(run)).count() == 4
