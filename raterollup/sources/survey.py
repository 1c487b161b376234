"""Survey tables: one row per school and file, shared identity columns, count families.

Tables are read as Parquet from a folder holding ``<name>.parquet``. Reads
project only the columns a query needs, so the scan's ReadSchema is pruned and
filters on identity columns are pushed to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raterollup.functions.cleaning import recode_sentinels

KEY = "COMBOKEY"

# The eight identity columns every survey table starts with.
SHARED_ATTRIBUTES = ("LEA_STATE", "LEA_STATE_NAME", "LEAID", "LEA_NAME", "SCHID", "SCH_NAME", "COMBOKEY", "JJ")

# Survey tables in the order the school table joins them; suspensions is read
# by the audits but is not part of the school table.
JOINED_SURVEY_TABLES = (
    "enrollment",
    "referrals_arrests",
    "school_characteristics",
    "school_support",
    "corporal_punishment",
    "expulsions",
    "restraint_seclusion",
)
SURVEY_TABLES = JOINED_SURVEY_TABLES + ("suspensions",)
MEAL_LINES_TABLE = "lunch_lines"

# Student groups: survey code and the name used in derived metric columns.
GROUPS = (
    ("WH", "WHITE"),
    ("HI", "HISPANIC"),
    ("BL", "BLACK"),
    ("AS", "ASIAN"),
    ("AM", "NATIVE"),
    ("HP", "PACIFIC"),
    ("TR", "TWO_OR_MORE"),
)
GROUP_NAMES = tuple(name for _, name in GROUPS) + ("DISABLED",)


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def survey(self, name: str, sentinel_to: float | None = 0.0) -> DataFrame:
        """A survey table with reserved codes recoded in every numeric column."""
        return recode_sentinels(self.read(name), to=sentinel_to)
