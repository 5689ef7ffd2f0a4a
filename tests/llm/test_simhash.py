from random import Random

import numpy as np
import pyarrow as pa
import pytest

from groundswell.llm import hamming_trie, simhash
from groundswell.llm.hamming_trie import BinaryTries
from groundswell.llm.simhash import cluster_fingerprints, cluster_near_duplicates
from tests.llm import plain
from tests.llm.corpora import collect_by_id


def generate_fingerprint_chains(seed: int, count: int) -> list[int]:
    """Generate fingerprints at Hamming distance 0 to 7 from an earlier one, plus a dense cluster."""
    rng = Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return fingerprints + [
        fingerprints[2] ^ rng.getrandbits(20) for _ in range(count // 4)
    ]


@pytest.mark.parametrize("budget", [0, 1, 4, 6])
def test_trie_self_join_matches_brute_force(monkeypatch, budget):
    monkeypatch.setattr(hamming_trie, "FRONTIER", 500)
    fingerprints = sorted(set(generate_fingerprint_chains(budget, 500)))
    tries = BinaryTries(
        np.array(fingerprints, np.uint64), np.array([0, len(fingerprints)])
    )
    root = np.array([0])
    expected = plain.hamming_classes(dict(enumerate(fingerprints)), budget)
    assert dict(enumerate(tries.connect(root, root, budget))) == expected


@pytest.mark.parametrize("distance, tile", [(4, 8), (2, 10_000)])
def test_subtrie_and_tile_partitioning_preserves_components(
    spark, monkeypatch, distance, tile
):
    monkeypatch.setattr(simhash, "TILE_LEAVES", tile)
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 1)
    fingerprints = dict(
        zip(Random(0).sample(range(9999), 500), generate_fingerprint_chains(1, 400))
    )
    signed = np.array(list(fingerprints.values()), np.uint64).view(np.int64)
    df = spark.createDataFrame(
        pa.table({"doc_id": list(fingerprints), "fingerprint": signed})
    )
    result = collect_by_id(cluster_fingerprints(df, distance))
    expected = plain.hamming_classes(fingerprints, distance)
    assert {doc_id: row["component_id"] for doc_id, row in result.items()} == expected


def test_fingerprints_and_components_match_reference(docs, texts, tight_limits):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    components = plain.hamming_classes(fingerprints, 4)
    result = collect_by_id(cluster_near_duplicates(docs))
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in result.items()
    } == fingerprints
    assert {doc_id: row["component_id"] for doc_id, row in result.items()} == components
    assert len(set(components.values())) < len(components)
