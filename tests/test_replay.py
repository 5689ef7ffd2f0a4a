"""Check that replay splits a table into slices without buffering it in memory."""

from groundswell.sources.replay import Replay


def test_slices_are_written_without_sorting_the_rows(spark, tmp_path):
    df = spark.range(1000, numPartitions=1)
    df = df.selectExpr("id", "timestamp_seconds(id % 2) AS arrived_at")
    status_store = spark._jsparkSession.sharedState().statusStore()
    with Replay(df, "unsorted") as replay:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        plan = status_store.executionsList().last().physicalPlanDescription()
        output = replay.job.append("copy", replay.stream, str(tmp_path))
        replay.play()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert sorted(row.id for row in output.read().collect()) == list(range(1000))
