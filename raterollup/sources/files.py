"""Published files as they come: survey tables as CSV, and folders of raw meal export files.

Load them once, write the result as ``<table>.parquet`` into one folder, and every
query of the library can read that folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raterollup.functions.ratios import quote
from raterollup.operators.storage import cut_lineage, run_folder, write_parquet
from raterollup.sources.survey import SHARED_ATTRIBUTES, SURVEY_TABLES

TEXT_PREFIXES = ("SCH_GRADE_", "SCH_STATUS_", "SCH_FTESECURITY_IND")


def is_text(column: str) -> bool:
    return column in SHARED_ATTRIBUTES or column.startswith(TEXT_PREFIXES)


#: A line of a CSV file: where it stands, and how many quotes stand before it in its block of the file.
_LINE = "path string, block long, at long, line string, quotes long, before long, even long, odd long"


def _quoted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the quotes before each line of a block, and finds the last line so far with an even count, and with an odd one."""
    here, total, last = None, 0, [-1, -1]
    for batch in batches:
        counts = pc.count_substring(batch.column("line"), '"').to_numpy().astype(np.int64)
        at = batch.column("at").to_numpy()
        blocks = list(zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()))
        before, marks = np.zeros(len(at), np.int64), np.zeros((2, len(at)), np.int64)
        ends = [k for k in range(1, len(at)) if blocks[k] != blocks[k - 1]] + [len(at)]
        for a, b in zip([0, *ends], ends):
            if a < b:
                if blocks[a] != here:
                    here, total, last = blocks[a], 0, [-1, -1]
                before[a:b] = total + np.cumsum(counts[a:b]) - counts[a:b]
                for k in (0, 1):
                    marks[k, a:b] = np.maximum(np.maximum.accumulate(np.where(before[a:b] % 2 == k, at[a:b], -1)), last[k])
                total, last = int(before[b - 1] + counts[b - 1]), marks[:, b - 1].tolist()
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (counts, before, *marks))], ["path", "block", "at", "line", "quotes", "before", "even", "odd"])


def _records_across_lines(lines: DataFrame) -> DataFrame:
    """The records of lines some of which end inside a quoted field: path, at, record.

    Whether a line break is inside a field depends on all quotes before it, so these are
    counted per block first, and the blocks' counts added up. Only records of several lines
    are shuffled, to put their lines together.
    """
    lines = lines.mapInArrow(_quoted, _LINE)
    # A block's last line knows what all of them have: its quotes, and its last even and odd line.
    last = F.max_by(F.struct((F.col("before") + F.col("quotes")).alias("quotes"), "even", "odd"), "at").alias("last")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(last).select("path", "block", "last.*").withColumn("ahead", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)))
    first = F.when(F.col("ahead") % 2 == 0, F.col("even")).otherwise(F.col("odd"))  # the last line that begins a record
    blocks = blocks.select("path", "block", "ahead", F.last(F.when(first >= 0, first), ignorenulls=True).over(earlier).alias("open"))
    placed = lines.join(F.broadcast(cut_lineage(blocks)), ["path", "block"]).withColumn("begins", (F.col("before") + F.col("ahead")) % 2 == 0)
    own = F.when(F.col("ahead") % 2 == 0, F.col("even")).otherwise(F.col("odd"))
    single = placed.where("begins and quotes % 2 = 0").select("path", "at", F.col("line").alias("record"))
    several = placed.where("not begins or quotes % 2 = 1").groupBy("path", F.when(own >= 0, own).otherwise(F.col("open")).alias("first"))
    joined = several.agg(F.array_sort(F.collect_list(F.struct("block", "at", "line"))).alias("lines")).select("path", F.col("first").alias("at"), F.array_join("lines.line", "\n"))
    return single.union(joined)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files, a text each, though quoted fields hold line breaks: path, at, record, header.

    Files are read in blocks by many tasks. A file's header is its first record that isn't
    empty. One pass over the lines finds the headers, and whether any line has a quote
    without its pair. If none has, each line is a record and nothing has to be counted.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")
    )
    has_text = F.regexp_replace("line", "\r$", "") != ""
    unpaired = F.expr("""bool_or((length(line) - length(replace(line, '"', ''))) % 2 = 1)""")
    found = cut_lineage(lines.groupBy("path").agg(F.min(F.when(has_text, F.col("at"))).alias("at"), unpaired.alias("unpaired")))
    one_line_each = found.where("unpaired").isEmpty()
    records = lines.select("path", "at", F.col("line").alias("record")) if one_line_each else _records_across_lines(lines)
    headers = F.broadcast(found.select("at", F.lit(True).alias("header")))
    return records.join(headers, "at", "left").select("path", "at", F.regexp_replace("record", "\r$", "").alias("record"), F.col("header").isNotNull().alias("header"))


def survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """A survey table from CSV with a header: keys and flags stay text, everything else is a number.

    Empty fields and NA are NULL. Large files are read by many tasks, see ``csv_records``.
    """
    names = spark.read.csv(path, header=True, multiLine=True, escape='"').columns
    rows = csv_records(spark, path).where("record != '' AND NOT header")
    fields = F.from_csv("record", ", ".join(f"c{k} string" for k in range(len(names))), {"escape": '"'}).alias("f")
    values = {c: f"nullif(nullif(f.c{k}, ''), 'NA')" for k, c in enumerate(names)}
    return rows.select(fields).selectExpr(*[f"{v if is_text(c) else f'try_cast({v} AS DOUBLE)'} AS {quote(c)}" for c, v in values.items()])


def column_summary(df: DataFrame, table: str) -> DataFrame:
    """A row per column: place, type, rows, NULLs, and characters of a text column or total of a number column."""
    kinds = dict(df.dtypes)
    items, sums = [], ["count(1) AS n"]
    for i, c in enumerate(df.columns, 1):
        text = kinds[c] == "string"
        sums += [f"count({quote(c)}) AS c{i}", f"sum({f'length({quote(c)})' if text else quote(c)}) AS s{i}"]
        amounts = f"s{i}, CAST(NULL AS DOUBLE)" if text else f"CAST(NULL AS BIGINT), s{i}"
        items.append(f"'{c}', {i}, '{kinds[c]}', n, n - c{i}, {amounts}")
    names = "column_name, ordinal, type, n_rows, n_null, n_chars, total"
    return df.selectExpr(*sums).selectExpr(f"'{table}' AS table_name", f"stack({len(items)}, {', '.join(items)}) AS ({names})")


def survey_files_import(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load ``<table>.csv`` of all survey tables, write them as Parquet, and report what each column holds."""
    folder, out = run_folder(spark, "survey-files", out_dir), None
    for name in SURVEY_TABLES:
        loaded = write_parquet(survey_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv"), f"{folder}/{name}.parquet")
        summary = column_summary(loaded, name)
        out = summary if out is None else out.union(summary)
    return out


def meal_lines(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The lines of all text files in a folder: file_name, line_no (from 1) and line.

    Long files are read by many tasks. Lines are numbered within their block of the
    file first; the lines of earlier blocks are then added, from one row per block.
    """
    folder = run_folder(spark, "meal-files", out_dir)
    read = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    lines = write_parquet(read, f"{folder}/blocks.parquet")
    blocks = lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.expr("coalesce(sum(n) OVER (PARTITION BY path ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    blocks = write_parquet(blocks.withColumn("before", before), f"{folder}/offsets.parquet")
    numbered = lines.join(blocks, ["path", "block"]).select("file_name", (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")
    return write_parquet(numbered, f"{folder}/lunch_lines.parquet")
