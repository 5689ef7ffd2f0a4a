import pyarrow as pa
import pytest

from groundswell.llm.documents import deduplicate_by_key, stored


@pytest.fixture
def repeating(spark):
    rows = [
        ("a", 1, "x"),
        ("b", 1, "y"),
        ("b", 1, "z"),
        (None, 2, "x"),
        ("c", None, "x"),
    ]
    return spark.createDataFrame(rows, "text string, doc_id long, repeated string")


def test_deduplicates_by_key_without_shuffling_corpus(repeating, capsys):
    deduplicated_df = deduplicate_by_key(repeating)
    deduplicated_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert set(deduplicated_df.collect()) == {("b", 1, "z"), (None, 2, "x")}


def test_deduplicates_by_key_above_broadcast_limit(repeating, tight_limits):
    assert set(deduplicate_by_key(repeating).collect()) == {
        ("b", 1, "z"),
        (None, 2, "x"),
    }


def test_arrow_batch_size_is_bounded(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'x') AS text"
    )
    row_counts, sizes = zip(
        *stored(texts_df.mapInArrow(measure_batches, "rows long, size long")).collect()
    )
    assert sum(row_counts) == 2000 and max(sizes) < 4 << 20
