"""Cleaned survey tables and parsed meal exports, each written with its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterollup.functions.cleaning import is_school_key, recode_sentinels
from raterollup.operators.storage import run_folder, write_parquet
from raterollup.sources import meals
from raterollup.sources.survey import KEY, Tables


def _by_key_quality(df: DataFrame, path: str) -> DataFrame:
    """Write all rows once, those with a malformed key apart; returns the others."""
    marked = df.withColumn("valid_key", is_school_key(F.col(KEY)).cast("int"))
    return write_parquet(marked, path, [KEY], "valid_key").where("valid_key = 1").drop("valid_key")


def enrollment_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrolment table, one row per school, reserved codes recoded; malformed keys quarantined in ``valid_key=0``.

    Rows sharing a key are copies, so exact de-duplication leaves one row per key.
    """
    cleaned = Tables(spark, data_dir).survey("enrollment").dropDuplicates()
    return _by_key_quality(cleaned, f"{run_folder(spark, 'enrollment_clean', out_dir)}/table")


def referrals_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Referral table with reserved codes recoded and exact repeats dropped.

    Keys that still have differing rows keep all of them and are written to a
    quarantine list; malformed keys are quarantined and not returned. Repeats are
    dropped before codes are recoded, so rows that differ only in a reserved code
    are reported too.
    """
    folder = run_folder(spark, "referrals_clean", out_dir)
    good = _by_key_quality(recode_sentinels(Tables(spark, data_dir).read("referrals_arrests").dropDuplicates()), f"{folder}/table")
    conflicts = good.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    write_parquet(conflicts, f"{folder}/quarantine_conflicting_keys")
    return good


def meal_export_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed row per distinct data line of the meal exports; short lines also quarantined."""
    return written_records(spark, data_dir, out_dir).select(*meals.MEAL_COLUMNS)


def written_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the meal exports into a written table, each record with its place."""
    folder = run_folder(spark, "meal_export_parse", out_dir)
    written = write_parquet(meals.parsed_lines(Tables(spark, data_dir).read("lunch_lines")), f"{folder}/parsed", sort_by=["file_name", "line_no"])
    write_parquet(written.where(F.col("n_fields") < meals.N_FIELDS).select("file_name", "line_no", "n_fields"), f"{folder}/quarantine_short")
    return written


def meal_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that are not a full 12-field record with a 12-digit key."""
    return meals.rejected_lines(Tables(spark, data_dir).read("lunch_lines"))


def meal_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, data lines, short and repeated lines, distinct keys, header check."""
    return meals.file_audit(Tables(spark, data_dir).read("lunch_lines"))
