"""Tests for substring and suffix-array deduplication and their shared components."""

from collections import defaultdict
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundswell.llm import difference_cover, minimisers
from groundswell.llm.difference_cover import COVER, PERIOD, SuffixSorter
from groundswell.llm.substring_dedup import count_repeated_windows, dedup_substrings
from groundswell.llm.suffix_dedup import dedup_by_suffix_array
from groundswell.llm.texts import Words
from tests.llm import plain
from tests.llm.corpora import collect_by_id, documents, generate_text


@pytest.fixture
def crowded_buckets(monkeypatch, tight_limits):
    limits = {
        "CHUNK_WINDOWS": 700,
        "MERGE_BYTES": 9000,
        "BLOCK_BYTES": 1,
        "SAMPLE_SHARE": 1.0,
    }
    for name, value in (limits | {"CROWD_BOUNDS": (4, 4)}).items():
        monkeypatch.setattr(minimisers, name, value)
    monkeypatch.setattr(difference_cover, "BUCKET_SUFFIXES", 200)


@pytest.fixture(params=["as it is", "crowded"])
def either_way(request, spark):
    if request.param == "crowded":
        request.getfixturevalue("crowded_buckets")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_difference_cover_generates_every_residue():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("\x00ab", min_size=1, max_size=9), st.integers(1, 70)),
        min_size=1,
    )
)
def test_sorted_buckets_form_complete_suffix_array(parts):
    data = "".join(part * repeats for part, repeats in parts[:6]).encode()
    with patch.object(difference_cover, "BUCKET_SUFFIXES", 100):
        sorter = SuffixSorter(np.frombuffer(data, np.uint8))
        suffixes = np.concatenate(list(sorter.sorted_buckets(np.arange(len(data)))))
    assert suffixes.tolist() == sorted(range(len(data)), key=lambda start: data[start:])


@pytest.mark.parametrize("window, passes", [(13, 2), (2, 1)])
def test_removes_word_windows_seen_in_earlier_documents(
    docs, texts, window, passes, either_way
):
    tokenized = {doc_id: tuple(plain.words(text)) for doc_id, text in texts.items()}
    assert collect_by_id(dedup_substrings(docs, window, passes)) == {
        doc_id: {
            "n_words": len(tokenized[doc_id]),
            "n_removed": len(tokenized[doc_id]) - len(retained),
            "spans": spans,
            "text": " ".join(retained),
        }
        for doc_id, (retained, spans) in plain.remove_repeated_spans(
            tokenized, window, False
        ).items()
    }


@pytest.mark.parametrize("length, passes", [(100, 2), (11, 1)])
def test_removes_byte_spans_after_first_occurrence(
    docs, texts, length, passes, either_way
):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert collect_by_id(dedup_by_suffix_array(docs, length, passes)) == {
        doc_id: {
            "n_bytes": len(encoded[doc_id]),
            "n_removed": len(encoded[doc_id]) - len(retained),
            "spans": spans,
            "kept": bytes(retained),
        }
        for doc_id, (retained, spans) in plain.remove_repeated_spans(
            encoded, length, True
        ).items()
    }


def test_repeated_window_counts_are_exact(docs, texts, either_way):
    doc_ids_by_window = defaultdict(list)
    for doc_id, words in (
        (doc_id, plain.words(text)) for doc_id, text in texts.items()
    ):
        for i in range(len(words) - 12):
            doc_ids_by_window[" ".join(words[i : i + 13])].append(doc_id)
    assert collect_by_id(count_repeated_windows(docs, passes=1), "window") == {
        window: {"occurrences": len(ids), "first_doc_id": min(ids)}
        for window, ids in doc_ids_by_window.items()
        if len(ids) > 1
    }


def test_frequent_phrase_does_not_cause_bucket_skew(spark, crowded_buckets):
    rng = Random(2)
    docs = documents(
        spark,
        {
            n: f"{generate_text(rng, 9)} hot spot {generate_text(rng, 9)}"
            for n in range(600)
        },
    )

    def compute_bucket_sizes(rows):
        yield pa.record_batch(
            {"size": np.unique(rows["bucket"].to_numpy(), return_counts=True)[1]}
        )

    window_config = minimisers.WindowConfig(
        Words.of, length=4, gram=1, repeats_within_document=False
    )
    sizes_df = minimisers.map_buckets(
        docs, window_config, compute_bucket_sizes, "size long", passes=1
    )
    assert max(row.size for row in sizes_df.collect()) < 10
