"""Near-duplicate clustering of SimHash fingerprints using binary trie joins.

The 64 bits are split into `distance + EXACT_BLOCKS` blocks. Two near-duplicate fingerprints match
on at least `EXACT_BLOCKS` of them, so each combination of blocks forms the exact-match prefix of
one trie. The subtries under that prefix are independent: Spark distributes them across tasks, and
each is self-joined (see `hamming_trie`). An oversized subtrie is split into tiles, and the tile
pairs are joined in separate tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from groundswell.llm.documents import stored, select_texts
from groundswell.llm.hamming_trie import BinaryTries
from groundswell.llm.texts import Texts, extract_spans, slice_batches, run_starts
from groundswell.operators.combining import rebatch_by_size
from groundswell.operators.components import connected_components
from groundswell.operators.skew import skew_aware_join, hash_salt

HASH_SEED = 42
EXACT_BLOCKS = 2
TILE_LEAVES = 1 << 14
BLOCK_BYTES = 2 << 20

_CHUNK_SHINGLES = 1 << 17
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, most_differing_bits: int = 4
) -> DataFrame:
    """Cluster documents whose fingerprints are near-duplicates, directly or transitively.

    Returns `doc_id`, `fingerprint` (64 bits as a long) and `component_id`, the minimum id in the
    cluster. A text with fewer words than a shingle is treated as one shingle. A null text or one
    with no words has fingerprint 0, which is matched like any other. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = select_texts(docs).mapInArrow(
        fingerprint_fn, "doc_id long, fingerprint long"
    )
    return cluster_fingerprints(stored(fingerprints), most_differing_bits)


def cluster_fingerprints(
    fingerprints: DataFrame, most_differing_bits: int
) -> DataFrame:
    """Add `component_id` to a materialized table of `doc_id` and `fingerprint`."""
    if not 0 <= most_differing_bits <= 64 - EXACT_BLOCKS:
        raise ValueError(
            f"most_differing_bits must be between 0 and {64 - EXACT_BLOCKS}"
        )
    # Deduplicate by fingerprint so only the first document with each one enters the tries.
    min_doc_id = F.min("doc_id").alias("node")
    doc_count = F.count("*").alias("copies")
    leaves = stored(fingerprints.groupBy("fingerprint").agg(min_doc_id, doc_count))
    tiles = _build_tile_pairs(leaves, most_differing_bits).repartition("meeting")
    join_fn = partial(_join_tries, budget=most_differing_bits)
    edges = tiles.sortWithinPartitions("meeting").mapInArrow(
        join_fn, "node long, root long"
    )
    clusters = (
        leaves.join(connected_components(stored(edges)), "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("fingerprint", F.coalesce("root", "node").alias("root"))
    )
    labelled = skew_aware_join(
        fingerprints, clusters, ["fingerprint"], "doc_id", "left"
    )
    return labelled.selectExpr(
        "doc_id", "fingerprint", "nvl(root, doc_id) AS component_id"
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Texts.of(batch["text"]).lowered().words()
        rows, starts, ends = words.shingles(shingle_words)
        bit_counts = np.zeros((len(batch), 8, 8))
        for chunk_start in range(0, len(rows), _CHUNK_SHINGLES):
            chunk = slice(chunk_start, chunk_start + _CHUNK_SHINGLES)
            shingles = extract_spans(words.data, starts[chunk], ends[chunk])
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            # Building a histogram of each byte is much cheaper than counting individual bits.
            bin_offsets = 256 * rows[chunk]
            for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
                counts = np.bincount(bin_offsets + values, minlength=256 * len(batch))
                bit_counts[:, byte_index] += counts.reshape(-1, 256) @ _BITS_OF_BYTE
        is_set = (
            2 * bit_counts.reshape(-1, 64)
            > np.bincount(rows, minlength=len(batch))[:, None]
        )
        fingerprints = np.packbits(is_set, bitorder="little").view("<i8")
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _trie_prefix_masks(max_distance: int) -> list[int]:
    """Return the prefix bitmask of each trie as a signed integer."""
    num_blocks = max_distance + EXACT_BLOCKS
    boundaries = (1 << 64 * i // num_blocks for i in range(num_blocks + 1))
    block_masks = [high - low for low, high in pairwise(boundaries)]
    masks = [sum(selected) for selected in combinations(block_masks, EXACT_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tile_pairs(leaves: DataFrame, max_distance: int) -> DataFrame:
    """Assign leaves to tile pairs keyed by `meeting`. `side` is 0 for a self-join, else -1 or 1."""
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in _trie_prefix_masks(max_distance))
    )
    subtrie = F.xxhash64("top", F.col("fingerprint").bitwiseAND(F.col("top"))).alias(
        "subtrie"
    )
    exploded = leaves.withColumn("top", F.explode(masks)).select(
        "node", "fingerprint", subtrie
    )
    num_tiles = F.ceil(F.count("*") / TILE_LEAVES).cast("int").alias("tiles")
    oversized = exploded.groupBy("subtrie").agg(num_tiles).filter("tiles > 1")
    tiled = skew_aware_join(exploded, oversized, ["subtrie"], "node", "left").fillna(
        1, ["tiles"]
    )
    tile = hash_salt("fingerprint", F.col("tiles"))
    other = F.col("other")
    return tiled.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    ).select(
        F.xxhash64("subtrie", F.least(tile, other), F.greatest(tile, other)).alias(
            "meeting"
        ),
        F.signum(tile - other).cast("byte").alias("side"),
        "fingerprint",
        "node",
    )


def _join_tries(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Join the tries of each tile pair. Input must be sorted by `meeting`.

    The last tile pair of a chunk may be incomplete, so it is buffered until all its rows arrive.
    """
    pending = []
    for chunk in rebatch_by_size(batches, BLOCK_BYTES):
        rows = pa.concat_tables([*pending, chunk])
        last_pair_start = run_starts(rows["meeting"].to_numpy())[-1]
        pending = [rows.slice(last_pair_start)]
        if last_pair_start:
            yield _find_spanning_edges(rows.slice(0, last_pair_start), budget)
    yield from (_find_spanning_edges(rows, budget) for rows in pending)


def _find_spanning_edges(rows: pa.Table, budget: int) -> pa.RecordBatch:
    """Return edges, fewer than the leaves, that preserve the near-duplicate graph's components."""
    pair_ids, sides, hashes, nodes = (column.to_numpy() for column in rows)
    order = np.lexsort((hashes.view(np.uint64), sides, pair_ids))
    pair_ids = pair_ids[order]
    sides = sides[order]
    hashes = hashes[order]
    nodes = nodes[order]
    starts = np.union1d(run_starts(pair_ids), run_starts(sides))
    tries = BinaryTries(hashes.view(np.uint64), np.append(starts, len(rows)))
    single = np.flatnonzero(sides[starts] == 0)
    paired = np.flatnonzero(pair_ids[starts[1:]] == pair_ids[starts[:-1]])
    roots = nodes[
        tries.connect(np.append(single, paired), np.append(single, paired + 1), budget)
    ]
    endpoints = np.sort([nodes[nodes != roots], roots[nodes != roots]], axis=0)
    return pa.record_batch({"node": endpoints[1], "root": endpoints[0]})
