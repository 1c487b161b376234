"""Parsing raw meal-export lines: preamble, header, quoting, null tokens, repeats, truncation, footer."""

from raterollup.sources import meals

HEADER = (
    "Institution,Region,Region [School],Institution Name [School],Institution ID [School],Agency [School],"
    "Agency ID [School],Pupils All Grades [School],Free Meal Eligible [School],Direct Certification [School],"
    "Reduced-price Meal Eligible [School],Free and Reduced Meal Pupils [School]"
)
# Made-up export lines for the test (names and numbers are invented).
LINES = [
    "Export title",
    "Table: meals",
    "Year",
    "Rows",
    "",
    "Notes",
    HEADER,
    'A SCHOOL,Alpha,ALPHA,"Name, With Comma",="010000500870",DISTRICT ONE,="0100005","1,234",10,†,–,40',
    'A SCHOOL,Alpha,ALPHA,"Name, With Comma",="010000500870",DISTRICT ONE,="0100005","1,234",10,†,–,40',
    "B SCHOOL,Alpha,ALPHA,B School,010000500871,DISTRICT ONE,0100005,‡,5,3,2,",
    "C SCHOOL,Alpha,ALPHA,C School,=\"010000500872\"",
    "",
    "Footer note, with a comma",
    "† means not applicable",
]


def _lines(spark):
    return spark.createDataFrame([("f1.csv", i + 1, s) for i, s in enumerate(LINES)], "file_name string, line_no bigint, line string")


def test_parse(spark):
    rows = {r["COMBOKEY"]: r for r in meals.parsed_lines(_lines(spark)).collect()}
    assert set(rows) == {"010000500870", "010000500871", "010000500872"}
    a = rows["010000500870"]
    assert a["SCH_NAME"] == "Name, With Comma"
    assert a["ENROLLMENT_TOTAL_NCES"] == 1234.0
    assert a["DIRECT_CERT_LUNCH"] is None and a["REDUCED_PRICE_LUNCH"] is None
    assert a["FREE_AND_REDUCED_PRICE_LUNCH"] == 40.0 and a["LEAID"] == "0100005"
    b = rows["010000500871"]
    assert b["ENROLLMENT_TOTAL_NCES"] is None and b["FREE_AND_REDUCED_PRICE_LUNCH"] is None
    c = rows["010000500872"]
    assert c["n_fields"] == 5 and c["ENROLLMENT_TOTAL_NCES"] is None


def test_rejects_and_audit(spark):
    rej = meals.rejected_lines(_lines(spark)).collect()
    assert [(r["line_no"], r["n_fields"], r["reason"]) for r in rej] == [(11, 5, "short")]
    audit = meals.file_audit(_lines(spark)).first()
    assert audit["n_lines"] == len(LINES)
    assert audit["n_data"] == 4 and audit["n_short"] == 1 and audit["n_repeated"] == 1 and audit["n_keys"] == 3
    assert audit["header_ok"] is True


def test_long_and_half_quoted_fields(spark):
    long = "x" * 200_000
    lines = [*LINES[:7], f'A,Alpha,ALPHA,"{long}",="010000500870"', 'B,Alpha,ALPHA,"A" School,="010000500871"', 'C,Alpha,ALPHA,"say ""hi"", you",="010000500872"']
    frame = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")
    names = {r["COMBOKEY"]: r["SCH_NAME"] for r in meals.parsed_lines(frame).collect()}
    assert names == {"010000500870": long, "010000500871": '"A" School', "010000500872": 'say "hi", you'}


def test_quoted_fields_with_unusual_line_separators(spark):
    name = 'one\x85two\u2028"three", four'
    line = 'A,Alpha,ALPHA,"{}",="010000500870"'.format(name.replace('"', '""'))
    frame = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate([*LINES[:7], line])], "file_name string, line_no bigint, line string")
    assert [r["SCH_NAME"] for r in meals.parsed_lines(frame).collect()] == [name]
