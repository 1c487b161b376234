import pyarrow as pa
import pytest

from raterollup.llm import sift


@pytest.mark.parametrize("kind", ["long", "string"])
def test_every_key_is_marked_and_few_others(spark, kind):
    rows = spark.range(-5000, 5000).selectExpr(f"cast(nullif(id, 7) as {kind}) as id", "id % 10 = 7 as wanted")
    keys = rows.where("wanted").select("id")
    marked = rows.withColumn("marked", sift.may_hold(keys))
    assert "Python" not in marked._jdf.queryExecution().executedPlan().toString()
    assert marked.where("wanted and not marked or marked is null").isEmpty()
    assert marked.where("marked and not wanted").count() < 50
    assert rows.where(sift.may_hold(keys.limit(0))).isEmpty()


def test_rows_go_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    rows = spark.range(0, 3000, 1, 1).selectExpr("repeat('x', 10000) as text")
    found = [r.size for r in sift.Tables(spark, "sizes")(rows.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) >= 30_000_000 and max(found) < 2 * sift.BATCH_BYTES
    assert max(r.size for r in rows.mapInArrow(sizes, "size long").collect()) > 2 * sift.BATCH_BYTES  # the session's own limit is back
