"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``*_SQL`` constant computes one query's result from the raw tables,
registered as views under their table names. The SQL spells every column
family out by name and re-implements the ratio contract, the meal-line parse
and the roll-ups independently of the Spark plans, so comparing the two is a
real test. Statements are assembled from shared fragments below.
"""

from __future__ import annotations

# Student groups: survey code and metric name.
_GROUPS = (
    ("WH", "WHITE"),
    ("HI", "HISPANIC"),
    ("BL", "BLACK"),
    ("AS", "ASIAN"),
    ("AM", "NATIVE"),
    ("HP", "PACIFIC"),
    ("TR", "TWO_OR_MORE"),
)
_CODES = "(-3, -5, -6, -8, -9, -11)"
_INF = "CAST('inf' AS DOUBLE)"


def _clean(col: str, to: str = "0.0") -> str:
    return f"(CASE WHEN {col} IN {_CODES} THEN {to} ELSE {col} END)"


def _fam(*cols: str, to: str = "0.0") -> str:
    return "(" + " + ".join(_clean(c, to) for c in cols) + ")"


def _mf(prefix: str) -> tuple[str, str]:
    return (f"{prefix}M", f"{prefix}F")


def _nn(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _ratio(a: str, b: str) -> str:
    return (
        f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL OR isnan({a}) OR isnan({b}) THEN NULL "
        f"WHEN ({b}) = 0 THEN (CASE WHEN ({a}) > 0 THEN {_INF} WHEN ({a}) < 0 THEN -{_INF} END) "
        f"WHEN isnan(({a}) / ({b})) THEN NULL ELSE ({a}) / ({b}) END)"
    )


def _pt(a: str, b: str) -> str:
    return f"({_ratio(a, b)} * 1000.0)"


def _gap(x: str, base: str) -> str:
    return _ratio(f"({x}) - ({base})", base)


def _enrollment_cte(to: str = "0.0") -> str:
    cols = [
        f"{_fam(*_mf('TOT_ENR_'), to=to)} AS ENROLLMENT_TOTAL",
        f"{_fam(*_mf('TOT_IDEAENR_'), *_mf('TOT_504ENR_'), to=to)} AS ENROLLMENT_DISABLED",
    ]
    for code, name in _GROUPS:
        cols.append(f"{_fam(*_mf(f'SCH_ENR_{code}_'), to=to)} AS ENROLLMENT_{name}")
        cols.append(
            f"{_fam(*_mf(f'SCH_ENR_{code}_'), to=to)} - {_fam(*_mf(f'SCH_504ENR_{code}_'), to=to)} AS ENROLLMENT_{name}_EXCL_504"
        )
    return (
        "enr AS (SELECT COMBOKEY, LEA_STATE_NAME, LEAID, LEA_NAME, SCH_NAME, "
        + ", ".join(cols)
        + " FROM (SELECT DISTINCT * FROM enrollment) WHERE COMBOKEY IS NOT NULL)"
    )


def _referrals_cte(to: str = "0.0") -> str:
    ref = _mf("TOT_DISCWODIS_REF_")
    idea = _mf("TOT_DISCWDIS_REF_IDEA_")
    s504 = _mf("SCH_DISCWDIS_REF_504_")
    cols = [
        f"{_fam(*ref, *idea, *s504, to=to)} AS REFERRALS_TOTAL",
        f"{_fam(*idea, *s504, to=to)} AS REFERRALS_DISABLED",
    ]
    for code, name in _GROUPS:
        cols.append(
            f"{_fam(*_mf(f'SCH_DISCWODIS_REF_{code}_'), *_mf(f'SCH_DISCWDIS_REF_IDEA_{code}_'), to=to)} AS REFERRALS_{name}_EXCL_504"
        )
    return (
        "ref AS (SELECT COMBOKEY, "
        + ", ".join(cols)
        + " FROM (SELECT DISTINCT * FROM referrals_arrests) WHERE COMBOKEY IS NOT NULL)"
    )


_CHARS_CTE = (
    "chars AS (SELECT DISTINCT COMBOKEY, CASE WHEN SCH_STATUS_ALT = 'Yes' THEN 1.0 WHEN SCH_STATUS_ALT = 'No' THEN 0.0 END AS ALT_SCH, "
    "SCH_GRADE_G12 FROM school_characteristics WHERE COMBOKEY IS NOT NULL)"
)
_SUPPORT_CTE = (
    f"sup AS (SELECT DISTINCT COMBOKEY, {_clean('SCH_FTESECURITY_LEO')} AS FTE_LEO FROM school_support WHERE COMBOKEY IS NOT NULL)"
)

_UNQ = (
    "list_transform(p, lambda x: regexp_replace(CASE WHEN length(x) >= 2 AND x LIKE '\"%\"' "
    "THEN replace(x[2:-2], '\"\"', '\"') ELSE x END, '^=\"|\"$', '', 'g'))"
)


def _num(v: str) -> str:
    return f"(CASE WHEN {v} IS NULL OR {v} IN ('†', '–', '‡', '') THEN NULL ELSE TRY_CAST(replace({v}, ',', '') AS DOUBLE) END)"


def _txt(v: str) -> str:
    return f"(CASE WHEN {v} IN ('†', '–', '‡') THEN NULL ELSE {v} END)"


# Data lines: after line 7 of each file, non-blank, before the file's first blank line.
_DATA_LINES = (
    "ends AS (SELECT file_name, min(line_no) AS e FROM lunch_lines WHERE line_no > 7 AND trim(line) = '' GROUP BY file_name), "
    "dl AS (SELECT l.file_name, l.line_no, l.line FROM lunch_lines l LEFT JOIN ends USING (file_name) "
    "WHERE l.line_no > 7 AND trim(l.line) <> '' AND (ends.e IS NULL OR l.line_no < ends.e)), "
    "dlp AS (SELECT *, regexp_extract_all(line, '(?:^|,)(\"(?:[^\"]|\"\")*\"|[^,]*)', 1) AS p FROM dl)"
)
_PARSED = (
    _DATA_LINES
    + ", dd AS (SELECT file_name, line, min(line_no) AS line_no FROM dl GROUP BY file_name, line), "
    "dp AS (SELECT file_name, line_no, regexp_extract_all(line, '(?:^|,)(\"(?:[^\"]|\"\")*\"|[^,]*)', 1) AS p FROM dd), "
    f"df AS (SELECT file_name, line_no, len(p) AS n_fields, {_UNQ} AS q FROM dp), "
    "parsed AS (SELECT file_name, line_no, n_fields, "
    + ", ".join(
        [_txt(f"q[{i}]") + f" AS {n}" for n, i in (("LEA_STATE_NAME", 3), ("SCH_NAME", 4), ("COMBOKEY", 5), ("LEA_NAME", 6), ("LEAID", 7))]
        + [
            _num(f"q[{i}]") + f" AS {n}"
            for n, i in (
                ("ENROLLMENT_TOTAL_NCES", 8),
                ("FREE_LUNCH", 9),
                ("DIRECT_CERT_LUNCH", 10),
                ("REDUCED_PRICE_LUNCH", 11),
                ("FREE_AND_REDUCED_PRICE_LUNCH", 12),
            )
        ]
    )
    + " FROM df)"
)
_LUNCH = (
    _PARSED
    + ", firstrow AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY COMBOKEY ORDER BY file_name, line_no) AS rn "
    "FROM parsed WHERE COMBOKEY IS NOT NULL) WHERE rn = 1), "
    "lunch AS (SELECT COMBOKEY, ENROLLMENT_TOTAL_NCES, FREE_LUNCH, DIRECT_CERT_LUNCH, REDUCED_PRICE_LUNCH, "
    "coalesce(FREE_AND_REDUCED_PRICE_LUNCH, DIRECT_CERT_LUNCH) AS FREE_AND_REDUCED_PRICE_LUNCH, "
    "(FREE_AND_REDUCED_PRICE_LUNCH IS NULL AND DIRECT_CERT_LUNCH IS NOT NULL) AS DIRECT_CERT_FLAG FROM firstrow), "
    "lunchs AS (SELECT *, "
    + f"{_ratio('DIRECT_CERT_LUNCH', 'ENROLLMENT_TOTAL_NCES')} AS PCT_DIRECT_CERT_LUNCH, "
    + f"{_ratio('FREE_LUNCH', 'ENROLLMENT_TOTAL_NCES')} AS PCT_FREE_LUNCH, "
    + f"{_ratio('REDUCED_PRICE_LUNCH', 'ENROLLMENT_TOTAL_NCES')} AS PCT_REDUCED_PRICE_LUNCH, "
    + f"{_ratio('FREE_AND_REDUCED_PRICE_LUNCH', 'ENROLLMENT_TOTAL_NCES')} AS PCT_FREE_AND_REDUCED_PRICE_LUNCH FROM lunch)"
)

_KEYS_ALL = (
    "keys AS (SELECT COMBOKEY, bool_or(s = 'e') AS in_enrollment, bool_or(s = 'r') AS in_referrals, "
    "bool_or(s = 'c') AS in_characteristics, bool_or(s = 's') AS in_support, bool_or(s = 'p') AS in_corporal, "
    "bool_or(s = 'x') AS in_expulsions, bool_or(s = 'rs') AS in_restraint, bool_or(s = 'm') AS in_meals FROM ("
    "SELECT COMBOKEY, 'e' AS s FROM enrollment UNION ALL SELECT COMBOKEY, 'r' FROM referrals_arrests "
    "UNION ALL SELECT COMBOKEY, 'c' FROM school_characteristics UNION ALL SELECT COMBOKEY, 's' FROM school_support "
    "UNION ALL SELECT COMBOKEY, 'p' FROM corporal_punishment UNION ALL SELECT COMBOKEY, 'x' FROM expulsions "
    "UNION ALL SELECT COMBOKEY, 'rs' FROM restraint_seclusion UNION ALL SELECT COMBOKEY, 'm' FROM lunchs) "
    "WHERE COMBOKEY IS NOT NULL GROUP BY COMBOKEY)"
)


def _school_rates(src: str) -> str:
    cols = [
        f"{_pt('REFERRALS_TOTAL', 'ENROLLMENT_TOTAL')} AS REFERRALS_TOTAL_PER_THOUSAND",
        f"{_pt('REFERRALS_DISABLED', 'ENROLLMENT_DISABLED')} AS REFERRALS_DISABLED_PER_THOUSAND",
        f"{_ratio('REFERRALS_DISABLED', 'REFERRALS_TOTAL')} AS REFERRALS_DISABLED_PCT",
        f"{_ratio('ENROLLMENT_DISABLED', 'ENROLLMENT_TOTAL')} AS PCT_ENROLLMENT_DISABLED",
        f"{_pt('FTE_LEO', 'ENROLLMENT_TOTAL')} AS FTE_LEO_PER_THOUSAND",
    ]
    for _, n in _GROUPS:
        cols += [
            f"{_pt(f'REFERRALS_{n}_EXCL_504', f'ENROLLMENT_{n}_EXCL_504')} AS REFERRALS_{n}_EXCL_504_PER_THOUSAND",
            f"{_ratio(f'REFERRALS_{n}_EXCL_504', 'REFERRALS_TOTAL')} AS REFERRALS_{n}_EXCL_504_PCT",
            f"{_ratio(f'ENROLLMENT_{n}', 'ENROLLMENT_TOTAL')} AS PCT_ENROLLMENT_{n}",
        ]
    s1 = f"(SELECT *, {', '.join(cols)} FROM {src})"
    gaps = [f"{_gap('REFERRALS_DISABLED_PER_THOUSAND', 'REFERRALS_TOTAL_PER_THOUSAND')} AS PCT_DIFF_REFERRALS_DISABLED_PER_THOUSAND"]
    for _, n in _GROUPS:
        gaps.append(
            f"{_gap(f'REFERRALS_{n}_EXCL_504_PER_THOUSAND', 'REFERRALS_TOTAL_PER_THOUSAND')} AS PCT_DIFF_REFERRALS_{n}_EXCL_504_PER_THOUSAND"
        )
    return f"(SELECT *, {', '.join(gaps)} FROM {s1})"


_SUMMED = (
    "ENROLLMENT_TOTAL",
    "REFERRALS_TOTAL",
    "REFERRALS_DISABLED",
    "ENROLLMENT_DISABLED",
    *[f"ENROLLMENT_{n}" for _, n in _GROUPS],
    *[f"ENROLLMENT_{n}_EXCL_504" for _, n in _GROUPS],
    *[f"REFERRALS_{n}_EXCL_504" for _, n in _GROUPS],
    "ALT_SCH",
    "FTE_LEO",
    "ENROLLMENT_TOTAL_NCES",
    "FREE_LUNCH",
    "DIRECT_CERT_LUNCH",
    "REDUCED_PRICE_LUNCH",
    "FREE_AND_REDUCED_PRICE_LUNCH",
)
_SUMS = (
    "count(*) AS n_schools, "
    + ", ".join(f"coalesce(sum({c}), 0.0) AS {c}" for c in _SUMMED)
    + ", coalesce(sum(CASE WHEN ALT_SCH = 1 THEN ENROLLMENT_TOTAL END), 0.0) AS ENROLLMENT_ALT_SCHOOLS"
)

# School rows of the eight sources, identity from enrollment, all rates.
_SCHOOLS = (
    "WITH "
    + ", ".join([_enrollment_cte(), _referrals_cte(), _CHARS_CTE, _SUPPORT_CTE])
    + ", "
    + _LUNCH
    + ", "
    + _KEYS_ALL
    + ", base AS (SELECT k.*, e.LEA_STATE_NAME, e.LEAID, e.LEA_NAME, e.SCH_NAME, "
    + ", ".join(
        [f"e.{c}" for c in _SUMMED if c.startswith("ENROLLMENT_") and c != "ENROLLMENT_TOTAL_NCES"]
        + [f"r.{c}" for c in _SUMMED if c.startswith("REFERRALS_")]
        + ["c.ALT_SCH", "c.SCH_GRADE_G12", "s.FTE_LEO"]
        + [f"m.{c}" for c in ("ENROLLMENT_TOTAL_NCES", "FREE_LUNCH", "DIRECT_CERT_LUNCH", "REDUCED_PRICE_LUNCH", "FREE_AND_REDUCED_PRICE_LUNCH", "DIRECT_CERT_FLAG", "PCT_FREE_AND_REDUCED_PRICE_LUNCH")]
    )
    + " FROM keys k LEFT JOIN enr e USING (COMBOKEY) LEFT JOIN ref r USING (COMBOKEY) LEFT JOIN chars c USING (COMBOKEY) "
    "LEFT JOIN sup s USING (COMBOKEY) LEFT JOIN lunchs m USING (COMBOKEY)), "
    f"schools AS {_school_rates('base')}"
)


def _level_rates(src: str) -> str:
    inner = _school_rates(src)
    return (
        f"(SELECT *, {_ratio('ENROLLMENT_ALT_SCHOOLS', 'ENROLLMENT_TOTAL')} AS PCT_ENROLLMENT_ALT_SCHOOLS_X, "
        f"{_ratio('FREE_AND_REDUCED_PRICE_LUNCH', 'ENROLLMENT_TOTAL_NCES')} AS PCT_FREE_AND_REDUCED_PRICE_LUNCH_X FROM {inner})"
    )


_ROLLUP_COLS = (
    "n_schools, ENROLLMENT_TOTAL, REFERRALS_TOTAL, REFERRALS_DISABLED, ENROLLMENT_DISABLED, ENROLLMENT_BLACK, "
    "ENROLLMENT_BLACK_EXCL_504, REFERRALS_BLACK_EXCL_504, ALT_SCH, ENROLLMENT_ALT_SCHOOLS, FTE_LEO, ENROLLMENT_TOTAL_NCES, "
    "FREE_AND_REDUCED_PRICE_LUNCH, REFERRALS_TOTAL_PER_THOUSAND, REFERRALS_DISABLED_PER_THOUSAND, "
    "REFERRALS_BLACK_EXCL_504_PER_THOUSAND, PCT_DIFF_REFERRALS_DISABLED_PER_THOUSAND, "
    "PCT_DIFF_REFERRALS_BLACK_EXCL_504_PER_THOUSAND, PCT_ENROLLMENT_ALT_SCHOOLS_X AS PCT_ENROLLMENT_ALT_SCHOOLS, "
    "FTE_LEO_PER_THOUSAND, PCT_FREE_AND_REDUCED_PRICE_LUNCH_X AS PCT_FREE_AND_REDUCED_PRICE_LUNCH"
)

_NATIONAL = f"national AS {_level_rates(f'(SELECT {_SUMS} FROM schools)')}"
_STATE = f"state AS {_level_rates(f'(SELECT LEA_STATE_NAME, {_SUMS} FROM schools GROUP BY LEA_STATE_NAME)')}"
_LABELS = (
    "labels AS (SELECT LEAID, LEA_STATE_NAME, LEA_NAME FROM (SELECT LEAID, LEA_STATE_NAME, LEA_NAME, "
    "row_number() OVER (PARTITION BY LEAID ORDER BY COMBOKEY) AS rn FROM enrollment WHERE LEAID IS NOT NULL) WHERE rn = 1)"
)
_DISTRICT = (
    f"dsum AS {_level_rates(f'(SELECT LEAID, {_SUMS} FROM schools GROUP BY LEAID)')}, "
    + _LABELS
    + ", district AS (SELECT d.*, l.LEA_STATE_NAME, l.LEA_NAME FROM dsum d LEFT JOIN labels l ON d.LEAID IS NOT DISTINCT FROM l.LEAID)"
)


def _groups_of(src: str, keep: str) -> str:
    """Long group rows of a table that has the summed (or school) count columns."""
    parts = []
    for _, n in _GROUPS:
        parts.append(
            f"SELECT {keep}, '{n}' AS group_name, REFERRALS_{n}_EXCL_504 AS referrals, ENROLLMENT_{n} AS enrollment, "
            f"ENROLLMENT_{n}_EXCL_504 AS enrollment_excl_504, REFERRALS_TOTAL AS _refs, ENROLLMENT_TOTAL AS _enr FROM {src}"
        )
    parts.append(
        f"SELECT {keep}, 'DISABLED', REFERRALS_DISABLED, ENROLLMENT_DISABLED, ENROLLMENT_DISABLED, REFERRALS_TOTAL, ENROLLMENT_TOTAL FROM {src}"
    )
    u = " UNION ALL ".join(parts)
    s1 = (
        f"(SELECT *, {_pt('referrals', 'enrollment_excl_504')} AS per_thousand, {_ratio('referrals', '_refs')} AS referral_share, "
        f"{_ratio('enrollment', '_enr')} AS enrollment_share, {_pt('_refs', '_enr')} AS _total_rate FROM ({u}))"
    )
    return f"(SELECT *, {_gap('per_thousand', '_total_rate')} AS pct_diff FROM {s1})"


_GROUP_COLS = "group_name, referrals, enrollment, enrollment_excl_504, per_thousand, referral_share, enrollment_share, pct_diff"

NATIONAL_ROLLUP_SQL = f"{_SCHOOLS}, {_NATIONAL} SELECT {_ROLLUP_COLS} FROM national"
STATE_ROLLUP_SQL = f"{_SCHOOLS}, {_STATE} SELECT LEA_STATE_NAME, {_ROLLUP_COLS} FROM state"
DISTRICT_ROLLUP_SQL = f"{_SCHOOLS}, {_DISTRICT} SELECT LEAID, LEA_STATE_NAME, LEA_NAME, {_ROLLUP_COLS} FROM district"
ALL_LEVELS_ROLLUP_SQL = (
    f"{_SCHOOLS}, {_NATIONAL}, {_STATE}, {_DISTRICT} "
    f"SELECT 'national' AS level, NULL::VARCHAR AS LEA_STATE_NAME, NULL::VARCHAR AS LEAID, {_ROLLUP_COLS} FROM national "
    f"UNION ALL SELECT 'state', LEA_STATE_NAME, NULL::VARCHAR, {_ROLLUP_COLS} FROM state "
    f"UNION ALL SELECT 'district', LEA_STATE_NAME, LEAID, {_ROLLUP_COLS} FROM district"
)
LEVEL_GROUP_RATES_SQL = (
    f"{_SCHOOLS}, {_NATIONAL}, {_STATE}, {_DISTRICT}, lv AS ("
    "SELECT 'national' AS level, NULL::VARCHAR AS LEA_STATE_NAME, NULL::VARCHAR AS LEAID, * FROM national "
    "UNION ALL BY NAME SELECT 'state' AS level, NULL::VARCHAR AS LEAID, * FROM state "
    "UNION ALL BY NAME SELECT 'district' AS level, * FROM district) "
    f"SELECT level, LEA_STATE_NAME, LEAID, {_GROUP_COLS} FROM {_groups_of('lv', 'level, LEA_STATE_NAME, LEAID')}"
)
DISTRICT_LABELS_SQL = (
    "SELECT LEAID, any_value(LEA_STATE_NAME ORDER BY COMBOKEY) AS LEA_STATE_NAME, "
    "(array_agg(LEA_NAME ORDER BY COMBOKEY))[1] AS LEA_NAME, "
    "count(DISTINCT COMBOKEY) AS n_schools, count(DISTINCT LEA_NAME) AS n_names FROM enrollment WHERE LEAID IS NOT NULL GROUP BY LEAID"
)

_RATE_COLS = (
    "COMBOKEY, LEAID, ENROLLMENT_TOTAL, REFERRALS_TOTAL, REFERRALS_DISABLED, ENROLLMENT_DISABLED, "
    "REFERRALS_TOTAL_PER_THOUSAND, REFERRALS_DISABLED_PER_THOUSAND, REFERRALS_DISABLED_PCT, "
    "PCT_DIFF_REFERRALS_DISABLED_PER_THOUSAND"
)


def _er_rates(to: str = "0.0") -> str:
    sel = ", ".join(
        [f"e.{c}" for c in _SUMMED if c.startswith("ENROLLMENT_") and c != "ENROLLMENT_TOTAL_NCES"]
        + [f"r.{c}" for c in _SUMMED if c.startswith("REFERRALS_")]
    )
    return (
        f"WITH {_enrollment_cte(to)}, {_referrals_cte(to)}, "
        "k AS (SELECT COMBOKEY FROM enr UNION SELECT COMBOKEY FROM ref), "
        f"b AS (SELECT k.COMBOKEY, e.LEA_STATE_NAME, e.LEAID, {sel}, NULL::DOUBLE AS FTE_LEO "
        "FROM k LEFT JOIN enr e USING (COMBOKEY) LEFT JOIN ref r USING (COMBOKEY)), "
        f"er AS {_school_rates('b')}"
    )


SCHOOL_REFERRAL_RATES_SQL = f"{_er_rates()} SELECT {_RATE_COLS} FROM er"
SCHOOL_REFERRAL_RATES_SENTINEL_NULL_SQL = f"{_er_rates('NULL')} SELECT {_RATE_COLS} FROM er"
SCHOOL_GROUP_RATES_SQL = f"{_er_rates()} SELECT COMBOKEY, {_GROUP_COLS} FROM {_groups_of('er', 'COMBOKEY')}"

SCHOOL_LUNCH_SHARES_SQL = (
    f"WITH {_LUNCH} SELECT COMBOKEY, ENROLLMENT_TOTAL_NCES, FREE_LUNCH, DIRECT_CERT_LUNCH, REDUCED_PRICE_LUNCH, "
    "FREE_AND_REDUCED_PRICE_LUNCH, DIRECT_CERT_FLAG, PCT_DIRECT_CERT_LUNCH, PCT_FREE_LUNCH, PCT_REDUCED_PRICE_LUNCH, "
    "PCT_FREE_AND_REDUCED_PRICE_LUNCH FROM lunchs"
)
MEAL_EXPORT_PARSE_SQL = (
    f"WITH {_PARSED} SELECT LEA_STATE_NAME, SCH_NAME, COMBOKEY, LEA_NAME, LEAID, ENROLLMENT_TOTAL_NCES, FREE_LUNCH, "
    "DIRECT_CERT_LUNCH, REDUCED_PRICE_LUNCH, FREE_AND_REDUCED_PRICE_LUNCH FROM parsed"
)
MEAL_LINE_REJECTS_SQL = (
    f"WITH {_DATA_LINES}, x AS (SELECT file_name, line_no, len(p) AS n_fields, "
    "regexp_replace(CASE WHEN length(p[5]) >= 2 AND p[5] LIKE '\"%\"' THEN replace(p[5][2:-2], '\"\"', '\"') ELSE p[5] END, "
    "'^=\"|\"$', '', 'g') AS k FROM dlp) "
    "SELECT file_name, line_no, n_fields::INTEGER AS n_fields, CASE WHEN n_fields < 12 THEN 'short' WHEN n_fields > 12 THEN 'long' "
    "ELSE 'bad_key' END AS reason FROM x WHERE n_fields <> 12 OR k IS NULL OR NOT regexp_full_match(k, '[0-9]{12}')"
)
LUNCH_SHARE_OVER_ONE_SQL = (
    f"WITH {_LUNCH} SELECT COMBOKEY, ENROLLMENT_TOTAL_NCES, FREE_AND_REDUCED_PRICE_LUNCH, PCT_FREE_AND_REDUCED_PRICE_LUNCH, "
    "DIRECT_CERT_FLAG FROM lunchs WHERE PCT_FREE_AND_REDUCED_PRICE_LUNCH > 1"
)
SCHOOL_COVERAGE_SQL = (
    f"{_SCHOOLS} SELECT COMBOKEY, LEA_STATE_NAME, LEAID, LEA_NAME, SCH_NAME, in_enrollment, in_referrals, in_characteristics, "
    "in_support, in_corporal, in_expulsions, in_restraint, in_meals, (in_enrollment::INT + in_referrals::INT + "
    "in_characteristics::INT + in_support::INT + in_corporal::INT + in_expulsions::INT + in_restraint::INT + in_meals::INT) "
    "AS n_sources FROM schools"
)
SCHOOL_FLAGS_STAFF_SQL = (
    f"WITH {_enrollment_cte()}, {_CHARS_CTE}, {_SUPPORT_CTE}, "
    "k AS (SELECT COMBOKEY FROM enr UNION SELECT COMBOKEY FROM chars UNION SELECT COMBOKEY FROM sup) "
    f"SELECT k.COMBOKEY, c.ALT_SCH, c.SCH_GRADE_G12, s.FTE_LEO, {_pt('s.FTE_LEO', 'e.ENROLLMENT_TOTAL')} AS FTE_LEO_PER_THOUSAND "
    "FROM k LEFT JOIN enr e USING (COMBOKEY) LEFT JOIN chars c USING (COMBOKEY) LEFT JOIN sup s USING (COMBOKEY)"
)
ALT_SCHOOL_TOTALS_SQL = (
    f"{_SCHOOLS} SELECT coalesce(sum(ALT_SCH), 0.0) AS ALT_SCH, "
    "coalesce(sum(CASE WHEN ALT_SCH = 1 THEN ENROLLMENT_TOTAL END), 0.0) AS ENROLLMENT_ALT_SCHOOLS FROM schools"
)


def _alt_split(keys: str) -> str:
    k = f"{keys}, " if keys else ""
    g = f"GROUP BY {keys}, ALT_SCH" if keys else "GROUP BY ALT_SCH"
    inner = (
        f"(SELECT {k}ALT_SCH, count(*) AS n_schools, coalesce(sum(REFERRALS_TOTAL), 0.0) AS REFERRALS_TOTAL, "
        f"coalesce(sum(ENROLLMENT_TOTAL), 0.0) AS ENROLLMENT_TOTAL FROM schools WHERE ALT_SCH IN (0, 1) {g})"
    )
    return f"SELECT {k}ALT_SCH, n_schools, REFERRALS_TOTAL, ENROLLMENT_TOTAL, {_pt('REFERRALS_TOTAL', 'ENROLLMENT_TOTAL')} AS REFERRALS_TOTAL_PER_THOUSAND FROM {inner}"


ALT_VS_REGULAR_RATES_SQL = f"{_SCHOOLS} {_alt_split('')}"
STATE_ALT_RATES_SQL = f"{_SCHOOLS} {_alt_split('LEA_STATE_NAME')}"
LUNCH_SHARE_COVERAGE_SQL = (
    f"{_SCHOOLS} SELECT count(*) AS n_schools, count(PCT_FREE_AND_REDUCED_PRICE_LUNCH) AS n_with_share, "
    "count(*) FILTER (WHERE DIRECT_CERT_FLAG) AS n_fallback FROM schools"
)
FALLBACK_STATES_SQL = (
    f"{_SCHOOLS} SELECT LEA_STATE_NAME, count(*) AS n_schools, count(*) FILTER (WHERE DIRECT_CERT_FLAG) AS n_fallback, "
    "count(*) FILTER (WHERE DIRECT_CERT_FLAG) / count(*) AS fallback_share FROM schools GROUP BY LEA_STATE_NAME "
    "HAVING count(*) FILTER (WHERE DIRECT_CERT_FLAG) > 0"
)

_STATE_GROUPS = f"sg AS {_groups_of('state', 'LEA_STATE_NAME, REFERRALS_TOTAL_PER_THOUSAND')}"

NATIONAL_GROUP_SHARES_SQL = (
    f"{_SCHOOLS}, {_NATIONAL}, ng AS {_groups_of('national', '1 AS one')} "
    f"SELECT group_name, referral_share, enrollment_share, {_nn('referral_share - enrollment_share')} AS gap, per_thousand, pct_diff FROM ng"
)
STATES_SHARE_DISPROPORTION_SQL = (
    f"{_SCHOOLS}, {_STATE}, {_STATE_GROUPS} SELECT group_name, count(*) AS n_states, "
    "count(*) FILTER (WHERE referral_share > enrollment_share) AS n_over FROM sg GROUP BY group_name"
)
STATES_RATE_ABOVE_TOTAL_SQL = (
    f"{_SCHOOLS}, {_STATE}, {_STATE_GROUPS} SELECT group_name, count(*) AS n_states, "
    "count(*) FILTER (WHERE per_thousand > REFERRALS_TOTAL_PER_THOUSAND) AS n_above FROM sg GROUP BY group_name"
)
STATES_DOUBLE_BLACK_SHARE_SQL = (
    f"{_SCHOOLS}, {_STATE}, {_STATE_GROUPS} SELECT LEA_STATE_NAME, "
    f"{_ratio('referral_share - enrollment_share', 'enrollment_share')} AS PCT_DIFF, referral_share AS REFERRALS_BLACK_EXCL_504_PCT, "
    "enrollment_share AS PCT_ENROLLMENT_BLACK FROM sg WHERE group_name = 'BLACK' AND referral_share > 2 * enrollment_share"
)
STATES_RANKED_NATIVE_DISPARITY_SQL = (
    f"{_SCHOOLS}, {_STATE}, {_STATE_GROUPS} SELECT CAST(row_number() OVER (ORDER BY pct_diff DESC NULLS LAST, "
    "LEA_STATE_NAME ASC NULLS LAST) AS INTEGER) AS rank, LEA_STATE_NAME, enrollment AS ENROLLMENT_NATIVE, "
    "enrollment_share AS PCT_ENROLLMENT_NATIVE, pct_diff AS PCT_DIFF, per_thousand AS REFERRALS_NATIVE_EXCL_504_PER_THOUSAND, "
    "REFERRALS_TOTAL_PER_THOUSAND FROM sg WHERE group_name = 'NATIVE'"
)
STATES_RANKED_DISABLED_SHARE_SQL = (
    f"{_SCHOOLS}, {_STATE} SELECT CAST(row_number() OVER (ORDER BY REFERRALS_DISABLED_PCT DESC NULLS LAST, "
    "LEA_STATE_NAME ASC NULLS LAST) AS INTEGER) AS rank, LEA_STATE_NAME, REFERRALS_DISABLED_PCT, PCT_ENROLLMENT_DISABLED FROM state"
)
STATES_ALT_SHARE_RANKED_SQL = (
    f"{_SCHOOLS}, {_STATE} SELECT CAST(row_number() OVER (ORDER BY PCT_ENROLLMENT_ALT_SCHOOLS_X DESC NULLS LAST, "
    "LEA_STATE_NAME ASC NULLS LAST) AS INTEGER) AS rank, LEA_STATE_NAME, PCT_ENROLLMENT_ALT_SCHOOLS_X AS PCT_ENROLLMENT_ALT_SCHOOLS, "
    "ENROLLMENT_ALT_SCHOOLS, ENROLLMENT_TOTAL FROM state"
)
STATE_GROUP_RATE_LEADERS_SQL = (
    f"{_SCHOOLS}, {_STATE}, {_STATE_GROUPS} SELECT group_name, rank, LEA_STATE_NAME, per_thousand, enrollment_excl_504, pct_diff "
    "FROM (SELECT *, CAST(row_number() OVER (PARTITION BY group_name ORDER BY per_thousand DESC NULLS LAST, LEA_STATE_NAME) AS INTEGER) "
    "AS rank FROM sg WHERE LEA_STATE_NAME IS NOT NULL AND enrollment_excl_504 >= 1000) WHERE rank <= 5"
)
DISTRICT_GROUP_OUTLIERS_SQL = (
    f"{_SCHOOLS}, {_DISTRICT}, dg AS {_groups_of('dsum', 'LEAID, REFERRALS_TOTAL_PER_THOUSAND')} "
    "SELECT LEAID, group_name, per_thousand, REFERRALS_TOTAL_PER_THOUSAND, enrollment_excl_504, referrals FROM dg "
    "WHERE enrollment_excl_504 >= 10 AND per_thousand > 2 * REFERRALS_TOTAL_PER_THOUSAND"
)


def _disproportion(keys: str) -> str:
    k = f"{keys}, " if keys else ""
    return (
        f"{_er_rates()}, g AS {_groups_of('er', 'LEA_STATE_NAME, REFERRALS_TOTAL_PER_THOUSAND')}, "
        "f AS (SELECT *, enrollment >= 10 AS el, enrollment >= 10 AND per_thousand > REFERRALS_TOTAL_PER_THOUSAND AS ov FROM g) "
        f"SELECT {k}group_name, count(*) FILTER (WHERE el) AS eligible, count(*) FILTER (WHERE ov) AS disproportionate, "
        "CASE WHEN count(*) FILTER (WHERE el) > 0 THEN (count(*) FILTER (WHERE ov)) / (count(*) FILTER (WHERE el)) END AS share "
        f"FROM f GROUP BY {k}group_name"
    )


SCHOOL_DISPROPORTION_SHARE_SQL = _disproportion("")
SCHOOL_DISPROPORTION_BY_STATE_SQL = _disproportion("LEA_STATE_NAME")


def _ntile(value: str, src: str) -> str:
    return (
        f"(SELECT *, CASE WHEN {value} IS NULL THEN NULL ELSE CAST(ntile(10) OVER (PARTITION BY {value} IS NULL "
        f"ORDER BY {value} ASC, LEAID ASC NULLS LAST) AS INTEGER) END AS decile FROM {src})"
    )


DISTRICT_ENROLLMENT_DECILE_SQL = f"{_SCHOOLS}, {_DISTRICT} SELECT LEAID, ENROLLMENT_TOTAL, decile FROM {_ntile('ENROLLMENT_TOTAL', 'dsum')}"
RATE_BY_ENROLLMENT_DECILE_SQL = (
    f"{_SCHOOLS}, {_DISTRICT}, d AS {_ntile('ENROLLMENT_TOTAL', 'dsum')}, s AS (SELECT decile, count(*) AS n_districts, "
    "sum(ENROLLMENT_TOTAL) AS ENROLLMENT_TOTAL, sum(REFERRALS_TOTAL) AS REFERRALS_TOTAL, sum(FTE_LEO) AS FTE_LEO FROM d "
    f"WHERE decile IS NOT NULL GROUP BY decile) SELECT *, {_pt('REFERRALS_TOTAL', 'ENROLLMENT_TOTAL')} AS REFERRALS_TOTAL_PER_THOUSAND, "
    f"{_pt('FTE_LEO', 'ENROLLMENT_TOTAL')} AS FTE_LEO_PER_THOUSAND FROM s"
)
LARGE_DISTRICTS_WITHOUT_OFFICERS_SQL = (
    f"{_SCHOOLS}, {_DISTRICT}, d AS {_ntile('ENROLLMENT_TOTAL', 'dsum')} SELECT count(*) AS n_districts, "
    "count(*) FILTER (WHERE FTE_LEO = 0) AS n_zero_leo, coalesce(sum(ENROLLMENT_TOTAL) FILTER (WHERE FTE_LEO = 0), 0.0) "
    "AS enrollment_zero_leo FROM d WHERE decile = 10"
)

_MODEL_RATES = ["REFERRALS_TOTAL_PER_THOUSAND", "REFERRALS_DISABLED_PER_THOUSAND"] + [
    f"REFERRALS_{n}_EXCL_504_PER_THOUSAND" for _, n in _GROUPS
]


def _noinf(c: str, alias: str | None = None) -> str:
    return f"(CASE WHEN {c} = {_INF} THEN NULL ELSE {c} END) AS {alias or c}"


_MID = (
    "mid AS (SELECT LEA_STATE_NAME, LEAID, LEA_NAME, "
    + ", ".join(
        [
            _noinf("PCT_FREE_AND_REDUCED_PRICE_LUNCH_X", "PCT_FREE_AND_REDUCED_PRICE_LUNCH"),
            _noinf("PCT_ENROLLMENT_ALT_SCHOOLS_X", "PCT_ENROLLMENT_ALT_SCHOOLS"),
            _noinf("FTE_LEO_PER_THOUSAND"),
        ]
        + [_noinf(c) for c in _MODEL_RATES]
    )
    + ", REFERRALS_TOTAL, ENROLLMENT_TOTAL FROM district)"
)
MODEL_INPUTS_DISTRICT_SQL = (
    f"{_SCHOOLS}, {_DISTRICT}, {_MID} SELECT LEA_STATE_NAME, LEAID, LEA_NAME, PCT_FREE_AND_REDUCED_PRICE_LUNCH, "
    "PCT_ENROLLMENT_ALT_SCHOOLS, FTE_LEO_PER_THOUSAND, " + ", ".join(_MODEL_RATES) + " FROM mid"
)
MODEL_INPUTS_SCHOOL_SQL = (
    f"{_SCHOOLS} SELECT LEA_STATE_NAME, COMBOKEY, SCH_NAME, SCH_GRADE_G12, "
    + ", ".join([_noinf(c) for c in ("PCT_FREE_AND_REDUCED_PRICE_LUNCH", "ALT_SCH", "FTE_LEO_PER_THOUSAND", *_MODEL_RATES)])
    + " FROM schools"
)
RATE_BY_LUNCH_DECILE_SQL = (
    f"{_SCHOOLS}, {_DISTRICT}, {_MID}, d AS {_ntile('PCT_FREE_AND_REDUCED_PRICE_LUNCH', 'mid')}, "
    "s AS (SELECT decile, count(*) AS n_districts, min(PCT_FREE_AND_REDUCED_PRICE_LUNCH) AS min_share, "
    "max(PCT_FREE_AND_REDUCED_PRICE_LUNCH) AS max_share, sum(REFERRALS_TOTAL) AS REFERRALS_TOTAL, "
    "sum(ENROLLMENT_TOTAL) AS ENROLLMENT_TOTAL FROM d WHERE decile IS NOT NULL GROUP BY decile) "
    f"SELECT *, {_pt('REFERRALS_TOTAL', 'ENROLLMENT_TOTAL')} AS REFERRALS_TOTAL_PER_THOUSAND FROM s"
)
DISTRICT_RATE_REGRESSION_SQL = (
    f"{_SCHOOLS}, {_DISTRICT}, {_MID}, p AS (SELECT PCT_FREE_AND_REDUCED_PRICE_LUNCH AS x, REFERRALS_TOTAL_PER_THOUSAND AS y "
    "FROM mid WHERE isfinite(PCT_FREE_AND_REDUCED_PRICE_LUNCH) AND isfinite(REFERRALS_TOTAL_PER_THOUSAND)), "
    "m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my FROM p), "
    "q AS (SELECT n, mx, my, (SELECT sum((x - mx) * (x - mx)) FROM p) AS sxx, (SELECT sum((y - my) * (y - my)) FROM p) AS syy, "
    "(SELECT sum((x - mx) * (y - my)) FROM p) AS sxy FROM m), "
    "f AS (SELECT n, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope, "
    "CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept, "
    "CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2, "
    "CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END AS residual_se, sxx, mx FROM q) "
    "SELECT n, slope, intercept, r2, residual_se, residual_se / sqrt(sxx) AS slope_se, "
    "residual_se * sqrt(1.0 / n + mx * mx / sxx) AS intercept_se, slope / (residual_se / sqrt(sxx)) AS slope_t, "
    "intercept / (residual_se * sqrt(1.0 / n + mx * mx / sxx)) AS intercept_t FROM f"
)
ENROLLMENT_SOURCE_GAP_SQL = (
    f"WITH {_enrollment_cte()}, {_LUNCH} SELECT e.COMBOKEY, e.ENROLLMENT_TOTAL, m.ENROLLMENT_TOTAL_NCES, "
    "m.ENROLLMENT_TOTAL_NCES - e.ENROLLMENT_TOTAL AS diff, "
    f"{_ratio('m.ENROLLMENT_TOTAL_NCES - e.ENROLLMENT_TOTAL', 'e.ENROLLMENT_TOTAL')} AS rel_diff "
    "FROM enr e JOIN lunchs m USING (COMBOKEY)"
)

_SURVEY = (
    "enrollment",
    "referrals_arrests",
    "school_characteristics",
    "school_support",
    "corporal_punishment",
    "expulsions",
    "restraint_seclusion",
    "suspensions",
)
SURVEY_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, (SELECT count(DISTINCT COMBOKEY) FROM {t}) AS keys, "
    f"(SELECT count(*) FROM {t} WHERE COMBOKEY IS NULL) AS null_keys, "
    f"(SELECT count(*) FROM (SELECT COMBOKEY FROM {t} WHERE COMBOKEY IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows, "
    f"(SELECT count(*) FROM {t} WHERE COMBOKEY IS NOT NULL AND (NOT regexp_full_match(COMBOKEY, '[0-9]{{12}}') "
    f"OR NOT coalesce(starts_with(COMBOKEY, LEAID), false))) AS bad_keys"
    for t in _SURVEY
)
_IDENT = "LEA_STATE, LEA_STATE_NAME, LEAID, LEA_NAME, SCHID, SCH_NAME, COMBOKEY, JJ"
_ENROLLMENT_COUNTS = [
    *_mf("TOT_ENR_"),
    *[c for code, _ in _GROUPS for c in _mf(f"SCH_ENR_{code}_")],
    *_mf("SCH_ENR_LEP_"),
    *_mf("TOT_IDEAENR_"),
    *_mf("TOT_504ENR_"),
    *[c for code, _ in _GROUPS for c in _mf(f"SCH_504ENR_{code}_")],
]
_REFERRAL_COUNTS = [
    *_mf("TOT_DISCWODIS_REF_"),
    *[c for code, _ in _GROUPS for c in _mf(f"SCH_DISCWODIS_REF_{code}_")],
    *_mf("TOT_DISCWDIS_REF_IDEA_"),
    *[c for code, _ in _GROUPS for c in _mf(f"SCH_DISCWDIS_REF_IDEA_{code}_")],
    *_mf("SCH_DISCWDIS_REF_504_"),
    "TOT_DISCWODIS_ARR_M",
    "TOT_DISCWDIS_ARR_IDEA_M",
    "SCH_DISCWDIS_ARR_504_M",
    "TOT_DISCWODIS_ARR_F",
    "TOT_DISCWDIS_ARR_IDEA_F",
    "SCH_DISCWDIS_ARR_504_F",
]


def _cleaned(table: str, counts: list[str]) -> str:
    cols = ", ".join(f"{_clean(c)} AS {c}" for c in counts)
    return (
        f"SELECT DISTINCT {_IDENT}, {cols} FROM {table} "
        "WHERE COMBOKEY IS NOT NULL AND regexp_full_match(COMBOKEY, '[0-9]{12}')"
    )


ENROLLMENT_CLEAN_SQL = _cleaned("enrollment", _ENROLLMENT_COUNTS)
REFERRALS_CLEAN_SQL = _cleaned("referrals_arrests", _REFERRAL_COUNTS)


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
