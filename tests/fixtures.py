"""Micro survey tables written as Parquet into a scratch folder (all values made up for tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession

CODES = ("WH", "HI", "BL", "AS", "AM", "HP", "TR")
SHARED = ("LEA_STATE", "LEA_STATE_NAME", "LEAID", "LEA_NAME", "SCHID", "SCH_NAME", "COMBOKEY", "JJ")


def mf(prefix: str) -> list[str]:
    return [f"{prefix}M", f"{prefix}F"]


ENROLLMENT = [
    *mf("TOT_ENR_"),
    *[c for g in CODES for c in mf(f"SCH_ENR_{g}_")],
    *mf("SCH_ENR_LEP_"),
    *mf("TOT_IDEAENR_"),
    *mf("TOT_504ENR_"),
    *[c for g in CODES for c in mf(f"SCH_504ENR_{g}_")],
]
REFERRALS = [
    *mf("TOT_DISCWODIS_REF_"),
    *[c for g in CODES for c in mf(f"SCH_DISCWODIS_REF_{g}_")],
    *mf("TOT_DISCWDIS_REF_IDEA_"),
    *[c for g in CODES for c in mf(f"SCH_DISCWDIS_REF_IDEA_{g}_")],
    *mf("SCH_DISCWDIS_REF_504_"),
    "TOT_DISCWODIS_ARR_M",
    "TOT_DISCWODIS_ARR_F",
]
TEXT_FLAGS = ["SCH_GRADE_G12", "SCH_STATUS_ALT"]


def identity(key: str, state: str, leaid: str, name: str) -> dict:
    return {
        "LEA_STATE": state[:2],
        "LEA_STATE_NAME": state,
        "LEAID": leaid,
        "LEA_NAME": f"DISTRICT {leaid}",
        "SCHID": key[7:],
        "SCH_NAME": name,
        "COMBOKEY": key,
        "JJ": "No",
    }


def write_table(spark: SparkSession, folder: str, name: str, rows: list[dict], numeric: list[str], text: list[str] = ()) -> None:
    cols = list(SHARED) + list(numeric) + list(text)
    schema = ", ".join([f"{c} string" for c in SHARED] + [f"{c} double" for c in numeric] + [f"{c} string" for c in text])
    def value(r: dict, c: str):
        v = r.get(c, 0.0 if c in numeric else None)
        return float(v) if c in numeric and v is not None else v

    data = [tuple(value(r, c) for c in cols) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def write_lines(spark: SparkSession, folder: str, lines: list[tuple[str, int, str]]) -> None:
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").coalesce(1).write.parquet(
        f"{folder}/lunch_lines.parquet"
    )
