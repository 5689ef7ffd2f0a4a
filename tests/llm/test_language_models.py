import math

import pytest
from pyspark.sql import functions as F

from groundswell.llm import token_tables
from groundswell.llm.ppm import score_with_ppm
from groundswell.llm.unigram import score_with_unigrams
from tests.llm import plain
from tests.llm.corpora import collect_by_id


@pytest.fixture
def few_broadcast_tokens(monkeypatch, tight_limits):
    monkeypatch.setattr(token_tables, "HEAD_TOKENS", 50)


def test_reference_ppm_probabilities_sum_to_one(texts):
    model = plain.PartialMatcher(texts.values(), order=3)
    for context in (b"ba ", b"qqa", b"qqq", b"\xff\xff\xff"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 4, 6])
def test_ppm_scores_match_reference(docs, texts, order, few_broadcast_tokens):
    model = plain.PartialMatcher(
        [text for n, text in texts.items() if n % 2 == 0], order
    )
    scores = collect_by_id(score_with_ppm(docs, F.col("doc_id") % 2 == 0, order))
    assert scores.keys() == texts.keys()
    for doc_id, text in texts.items():
        score = model.score(text)
        expected = {
            "n_symbols": len(model.steps(text)),
            "score": score,
            "bits": -score / math.log10(2),
        }
        assert scores[doc_id] == pytest.approx(expected)


def test_untrained_ppm_uses_eight_bits_per_symbol(docs):
    for row in collect_by_id(score_with_ppm(docs, F.lit(None))).values():
        assert row["bits"] == pytest.approx(8 * row["n_symbols"])


def test_unigram_scores_are_independent_of_broadcast_limit(
    docs, texts, few_broadcast_tokens
):
    expected = plain.unigram_scores(
        texts, [doc_id for doc_id in texts if doc_id % 2 == 0]
    )
    scores = collect_by_id(score_with_unigrams(docs, F.col("doc_id") % 2 == 0))
    assert scores == {doc_id: pytest.approx(row) for doc_id, row in expected.items()}
