"""School-meal eligibility exports kept as raw text lines (file_name, line_no, line).

Each export file has a preamble (lines 1-6), a header (line 7), data lines up to
the first blank line, then footer notes. Fields are comma separated with
CSV quoting; keys are written ``="010060800048"`` so spreadsheets keep the
leading zeros; numbers of 1,000 or more carry thousands commas; the tokens
† – ‡ stand for missing values.

Everything is column expressions on the line table: the field split is a
regular expression matching one quoted or unquoted field after each comma, so
a line is parsed inside whole-stage code without a Python round trip. The only
cross-line information, where each file's data block ends, is one row per file
and is joined back; Spark broadcasts it when it is small, so the largest file is
not gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raterollup.functions.cleaning import (
    is_school_key,
    null_tokens_to_null,
    parse_count,
    strip_spreadsheet_wrapper,
)

HEADER_LINE = 7
N_FIELDS = 12

# One CSV field after a comma: a double-quoted value (doubled quotes inside) or
# anything up to the next comma. Matched over "," + line, every match starts at
# its own comma, so empty fields are kept and the scan is linear in the line.
# Possessive repeats keep the matcher's stack flat however long a field is; text
# after a closing quote makes the field an unquoted one, so none of it is lost.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'

# Output names of fields 3-12, in field order.
TEXT_FIELDS = (("LEA_STATE_NAME", 3), ("SCH_NAME", 4), ("COMBOKEY", 5), ("LEA_NAME", 6), ("LEAID", 7))
COUNT_FIELDS = (
    ("ENROLLMENT_TOTAL_NCES", 8),
    ("FREE_LUNCH", 9),
    ("DIRECT_CERT_LUNCH", 10),
    ("REDUCED_PRICE_LUNCH", 11),
    ("FREE_AND_REDUCED_PRICE_LUNCH", 12),
)
MEAL_COLUMNS = tuple(n for n, _ in TEXT_FIELDS) + tuple(n for n, _ in COUNT_FIELDS)

# Header names expected in fields 8-12 of line 7, in order.
HEADER_COUNT_NAMES = (
    "Pupils All Grades",
    "Free Meal Eligible",
    "Direct Certification",
    "Reduced-price Meal Eligible",
    "Free and Reduced Meal Pupils",
)


def is_blank(line: Column) -> Column:
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))


def split_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """CSV field value: surrounding double quotes removed, doubled quotes undone."""
    quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (1-based) with CSV quoting and the spreadsheet wrapper removed; NULL if absent."""
    return strip_spreadsheet_wrapper(unquote(F.try_element_at(parts, F.lit(i))))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header of each file up to (excluding) its first blank line."""
    after_header = F.col("line_no") > HEADER_LINE
    ends = (
        lines.where(after_header & is_blank(F.col("line")))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("_data_end"))
    )
    return (
        lines.where(after_header & ~is_blank(F.col("line")))
        .join(ends, on="file_name", how="left")
        .where(F.col("_data_end").isNull() | (F.col("line_no") < F.col("_data_end")))
        .drop("_data_end")
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_parts`` (the CSV split) and ``n_fields``."""
    return lines.withColumn("_parts", split_fields(F.col("line"))).withColumn(
        "n_fields", F.size(F.col("_parts")).cast("int")
    )


def parse_record(parts: Column) -> list[Column]:
    cols = [null_tokens_to_null(field(parts, i)).alias(name) for name, i in TEXT_FIELDS]
    cols += [parse_count(field(parts, i)).alias(name) for name, i in COUNT_FIELDS]
    return cols


def parsed_lines(lines: DataFrame) -> DataFrame:
    """One typed row per distinct data line of each file, with file_name, line_no and n_fields.

    Identical data lines of one file count once (the smallest line_no is kept).
    """
    distinct = data_lines(lines).groupBy("file_name", "line").agg(F.min("line_no").alias("line_no"))
    with_parts = with_fields(distinct)
    return with_parts.select("file_name", "line_no", "n_fields", *parse_record(F.col("_parts")))


def record_keys(lines: DataFrame) -> DataFrame:
    """The school keys of the data lines (repeats included), parsed as ``parsed_lines`` parses them.

    Dropping identical lines never changes which keys occur, so a caller that
    needs only the key set skips the line-level de-duplication and its shuffle
    of the full line text.
    """
    key_field = dict(TEXT_FIELDS)["COMBOKEY"]
    key = null_tokens_to_null(field(split_fields(F.col("line")), key_field))
    return data_lines(lines).select(key.alias("COMBOKEY")).where(F.col("COMBOKEY").isNotNull())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines (repeats included) that are not a full 12-field record with a 12-digit key."""
    parts = with_fields(data_lines(lines))
    key = field(F.col("_parts"), 5)
    reason = (
        F.when(F.col("n_fields") < N_FIELDS, F.lit("short"))
        .when(F.col("n_fields") > N_FIELDS, F.lit("long"))
        .when(~is_school_key(key), F.lit("bad_key"))
    )
    return (
        parts.select("file_name", "line_no", "n_fields", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def file_audit(lines: DataFrame) -> DataFrame:
    """Per file: line counts, short and repeated data lines, distinct keys, header check."""
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    header = lines.where(F.col("line_no") == HEADER_LINE).select(
        "file_name", split_fields(F.col("line")).alias("_h")
    )
    checks = [F.size("_h") == N_FIELDS]
    for offset, name in enumerate(HEADER_COUNT_NAMES):
        checks.append(F.coalesce(field(F.col("_h"), 8 + offset).contains(name), F.lit(False)))
    header_ok = checks[0]
    for c in checks[1:]:
        header_ok = header_ok & c
    header = header.groupBy("file_name").agg(F.bool_and(header_ok).alias("header_ok"))

    data = with_fields(data_lines(lines))
    # A data line repeated k times within its file contributes k - 1 repeats.
    per_line = data.groupBy("file_name", "line").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first(F.col("n_fields")).alias("n_fields"),
        F.first(field(F.col("_parts"), 5)).alias("_key"),
    )
    stats = per_line.groupBy("file_name").agg(
        F.sum("_copies").alias("n_data"),
        F.sum(F.when(F.col("n_fields") < N_FIELDS, F.col("_copies")).otherwise(0)).alias("n_short"),
        F.sum(F.col("_copies") - 1).alias("n_repeated"),
        F.count_distinct("_key").alias("n_keys"),
    )
    return (
        per_file.join(stats, "file_name", "left")
        .join(header, "file_name", "left")
        .select(
            "file_name",
            F.col("n_lines").cast("bigint"),
            F.coalesce("n_data", F.lit(0)).cast("bigint").alias("n_data"),
            F.coalesce("n_short", F.lit(0)).cast("bigint").alias("n_short"),
            F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
            F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
            F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        )
    )
