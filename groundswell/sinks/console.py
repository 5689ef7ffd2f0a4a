"""Console sink for DataFrames of any size."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.operators.combining import rebatch_by_size

PAGE_BYTES = 8 << 20

_CODEC = "zstd"
_COMPRESSION_LEVEL = 9


def print_rows(df: DataFrame) -> None:
    """Print every row as a line of JSON, without truncation.

    Lines are sent to the driver in compressed pages. The driver fetches one partition at a time
    and decompresses one page at a time.
    """

    def compress_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, PAGE_BYTES):
            payload = "".join(f"{line}\n" for line in batch[0].to_pylist()).encode()
            page = pa.Codec(_CODEC, _COMPRESSION_LEVEL).compress(payload, asbytes=True)
            yield pa.record_batch({"size": [len(payload)], "page": [page]})

    lines = df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line")
    )
    for size, page in lines.mapInArrow(
        compress_pages, "size long, page binary"
    ).toLocalIterator():
        for line in pa.decompress(page, size, _CODEC, asbytes=True).splitlines(
            keepends=True
        ):
            # Use one write per line so that concurrent streams do not interleave mid-line.
            print(line.decode(), end="")
    print(end="", flush=True)
