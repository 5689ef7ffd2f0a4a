from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from groundswell.llm.decision_list import DecisionList, fit_decision_list
from groundswell.llm.quality import evaluate_quality, train_quality_rules
from tests.llm import plain
from tests.llm.corpora import collect_by_id, documents, generate_text


def test_text_statistics_match_reference(docs, texts):
    result = collect_by_id(evaluate_quality(docs, DecisionList((), True)))
    for doc_id, text in texts.items():
        expected = plain.compute_text_statistics(text)
        assert expected.items() <= result[doc_id].items()
        assert result[doc_id]["kept"] != expected["base_failed"]


def test_sequential_covering_learns_conjunction_and_prunes_noise(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    labels = ~(
        (features.a > 0.85) | (features.b > 0.6) & (features.c <= 0.3)
    ).to_numpy()
    model = fit_decision_list(
        features[:4000], labels[:4000] ^ (rng.random(4000) < 0.03)
    )
    rule_features = [
        {condition.feature for condition in rule.conditions} for rule in model.rules
    ]
    assert (
        rule_features[:2] in ([{"a"}, {"b", "c"}], [{"b", "c"}, {"a"}])
        and len(rule_features) <= 4
    )
    prediction_col = model.verdict({name: F.col(name) for name in features})
    predictions = (
        spark.createDataFrame(features[4000:])
        .select(prediction_col)
        .toArrow()[0]
        .to_numpy()
    )
    assert (predictions == labels[4000:]).mean() > 0.98


def test_identical_features_yield_no_rules():
    features = pd.DataFrame({"a": [1.0] * 6})
    assert fit_decision_list(features, np.arange(6) < 3) == DecisionList((), True)
    assert fit_decision_list(features, np.arange(6) < 1) == DecisionList((), False)


def test_rules_trained_on_bounded_sample_classify_unlabelled_documents(spark):
    rng = Random(1)
    # Deliberately corrupt every fourth text.
    corruptions = [lambda text: text.replace(" ", "### "), str.upper]
    texts = {
        n: (corruptions[n // 4 % 2] if n % 4 == 0 else str)(
            generate_text(rng, rng.randint(30, 80))
        )
        for n in range(400)
    }
    label_rows = [(n, int(n % 4 != 0)) for n in range(200)] + [
        (1, 0),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    docs = documents(spark, texts)
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    result = collect_by_id(
        evaluate_quality(docs, train_quality_rules(docs, labels_df, most_examples=120))
    )
    assert {n for n, row in result.items() if not row["kept"]} == set(range(0, 400, 4))
    assert (
        result[0]["rule"].startswith("symbols_per_word >") and result[1]["rule"] is None
    )
