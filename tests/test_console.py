"""Tests that the console sink prints every row and compresses the data sent to the driver."""

from groundswell.sinks import console
from tests.support.compare import read_printed_rows


def test_rows_are_fetched_compressed_and_printed_untruncated_in_order(
    spark, monkeypatch, capsys
):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "id", "repeat('é\\r\\n', 30) AS text"
    )
    to_local_iterator = type(df).toLocalIterator
    fetched_sizes = []

    def fetch_and_record_sizes(self):
        for row in to_local_iterator(self):
            fetched_sizes.append(len(row[-1]))
            yield row

    monkeypatch.setattr(type(df), "toLocalIterator", fetch_and_record_sizes)
    console.print_rows(df)
    assert read_printed_rows(capsys) == [
        {"id": n, "text": "é\r\n" * 30} for n in range(30_000)
    ]
    assert 0 < sum(fetched_sizes) < 30_000 * 20
