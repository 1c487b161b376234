"""Survey CSV files and meal export files, read back from text written by the test."""

from pathlib import Path

from raterollup.sources import files


def test_survey_csv_keeps_keys_and_odd_text(spark, scratch):
    Path(scratch, "t.csv").write_text(
        'COMBOKEY,SCH_NAME,TOT_ENR_M,SCH_GRADE_G12\n010000100001,"A ""B"", C\nD",-9,Yes\n010000100001,NA,1.5, Yes\n,École ,NA,\n', encoding="utf-8"
    )
    got = {tuple(r) for r in files.survey_csv(spark, f"{scratch}/t.csv").collect()}
    assert got == {("010000100001", 'A "B", C\nD', -9.0, "Yes"), ("010000100001", None, 1.5, " Yes"), (None, "École ", None, None)}
    summary = {r.column_name: tuple(r)[2:] for r in files.column_summary(files.survey_csv(spark, f"{scratch}/t.csv"), "t").collect()}
    assert summary["TOT_ENR_M"] == (3, "double", 3, 1, None, -7.5)
    assert summary["SCH_NAME"] == (2, "string", 3, 1, 16, None)


def test_csv_is_read_in_blocks_whatever_stands_in_quotes(spark, scratch):
    # Made-up names: line breaks and quotes in every place, one of them longer than a block.
    odd = ['a "b" c', "two\nlines", "\n", '"\n"', "x,y", "three\n\nlines\n", "crlf\r\nhere", "plain", "z" * 30_000 + "\n" + "y" * 30_000]
    rows = [(f"{k:012d}", odd[k % len(odd)] if k % 50 < len(odd) and k < 2000 else f"School {k}", float(k)) for k in range(6000)]
    text = "COMBOKEY,SCH_NAME,TOT_ENR_M\n" + "".join('{},"{}",{}\n'.format(k, name.replace('"', '""'), n) for k, name, n in rows)
    for name in ("one.csv", "two.csv"):
        Path(scratch, "in").mkdir(exist_ok=True)
        Path(scratch, "in", name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = files.survey_csv(spark, f"{scratch}/in")
        assert files.csv_records(spark, f"{scratch}/in").select("path").distinct().count() == 2
        assert spark.read.text(f"{scratch}/in").rdd.getNumPartitions() > 20
        assert sorted(map(tuple, found.collect())) == sorted(rows * 2)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_of_csv_files_are_not_shuffled(spark, scratch):
    """Blocks and headers are few, so they go to the lines, whether or not a field holds a line break."""
    for name, field in (("plain.csv", '"A ""B"", C"'), ("broken.csv", '"A\nB"')):
        Path(scratch, name).write_text("COMBOKEY,SCH_NAME\n" + "".join(f"{k:012d},{field}\n" for k in range(50)), encoding="utf-8")
        found = files.survey_csv(spark, f"{scratch}/{name}")
        assert found.count() == 50 and found.select("SCH_NAME").distinct().count() == 1
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_one_pass_finds_headers_and_unpaired_quotes(spark, scratch):
    """Before the rows themselves are read, each block of a file is read once."""
    Path(scratch, "t.csv").write_text("COMBOKEY,SCH_NAME\n" + "".join(f"{k:012d},School {k}\n" for k in range(4000)), encoding="utf-8")
    before, context = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.sparkContext
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    context.setJobGroup(scratch, "reading a CSV file")
    try:
        blocks = spark.read.text(f"{scratch}/t.csv").rdd.getNumPartitions()
        found = files.survey_csv(spark, f"{scratch}/t.csv")
        tracker = context.statusTracker()
        stages = {s for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds}
        tasks = sum(s.numCompletedTasks for s in map(tracker.getStageInfo, stages) if s)
        assert blocks > 40 and blocks <= tasks < 1.5 * blocks
        assert found.count() == 4000
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_empty_lines_and_files_have_no_rows(spark, scratch):
    # Made-up files: empty lines before the header and among the rows, a repeated header, a line of blanks, no line at all.
    texts = {"a.csv": "\n\nCOMBOKEY,SCH_NAME\n1,x\r\n\r\n\n1,x\nCOMBOKEY,SCH_NAME\n", "b.csv": "COMBOKEY,SCH_NAME\n  \n2", "c.csv": "\n\n", "d.csv": ""}
    rows = [("1", "x"), ("1", "x"), ("COMBOKEY", "SCH_NAME"), ("  ", None), ("2", None)]
    for name, more, added in (("plain", "", []), ("broken", '\n3,"y\n\nz"\n', [("3", "y\n\nz")])):
        Path(scratch, name).mkdir()
        for file, text in texts.items():
            Path(scratch, name, file).write_bytes((text + more * (file == "b.csv")).encode())
        found = [tuple(r) for r in files.survey_csv(spark, f"{scratch}/{name}").collect()]
        assert sorted(found, key=str) == sorted(rows + added, key=str)


def test_lines_are_numbered_across_blocks(spark, scratch):
    texts = {"long + one.csv": [f"line {i}" * (i % 7) for i in range(5000)], "b.csv": ['="01",†,"x ""y"""', "", "  last"]}
    Path(scratch, "in").mkdir()
    for name, lines in texts.items():
        Path(scratch, "in", name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = files.meal_lines(spark, f"{scratch}/in", scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(r.file_name, r.line_no): r.line for r in got} == {(n, i): x for n, lines in texts.items() for i, x in enumerate(lines, 1)}
    assert len(got) == 5003
