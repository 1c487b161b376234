"""Where jobs write: a shared folder named by the cluster, one new folder per run.

Outputs and lineage cuts go under ``spark.checkpoint.dir`` (the shared folder
every executor can reach) unless the caller passes an explicit folder. Every
write goes to a fresh ``run-<time>-<id>`` folder: nothing is ever overwritten or
removed, and a rerun writes the same content to a new folder.

A stopped run can be continued: give its ``run-...`` folder as ``out_dir``. Spark marks
each output that it finished with a file ``_SUCCESS``. Those are read as they are; an
output that was broken off stays where it is, and is written again beside it.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; on a local master a scratch folder is set when none is."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="raterollup-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def run_folder(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """The folder of a run: a new one in ``out_dir``, or, if that is a run's folder itself, this one or the step's folder in it."""
    base = (out_dir or f"{shared_dir(spark)}/raterollup").rstrip("/")
    if out_dir and re.search(r"/run-\d{8}T\d{6}-[0-9a-f]{8}$", base):
        return base if base.split("/")[-2] == name else f"{base}/{name}"
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def place(spark: SparkSession, path: str) -> tuple[str, bool]:
    """Where an output stands or goes, and whether it is finished there."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    files, attempt, at = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration()), 1, path
    while files.exists(hadoop(at)):
        if files.exists(hadoop(f"{at}/_SUCCESS")):
            return at, True
        attempt += 1
        at = f"{path}-{attempt}"
    return at, False


def written_at(table: DataFrame) -> str:
    """The folder of a written table."""
    return table.inputFiles()[0].rsplit("/", 1)[0]


def write_parquet(df: DataFrame, path: str, sort_by: list[str] | None = None, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, unless that was done before, and return the written table (lineage cut at the write)."""
    at, finished = place(df.sparkSession, path)
    if not finished:
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(at, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(at) if partition_by else df.sparkSession.read.parquet(at)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header line, unless that was done before; ``single_file`` only for small, bounded outputs."""
    at, finished = place(df.sparkSession, path)
    if not finished:
        out = df.coalesce(1) if single_file else df
        out.write.mode("errorifexists").option("header", True).csv(at)
    return at


def write_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as a JSON document per line, unless that was done before."""
    at, finished = place(df.sparkSession, path)
    if not finished:
        df.write.mode("errorifexists").json(at)
    return at


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder; survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
