from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from flowtally.llm.language import (
    FtrlConfig,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import SYLLABLES, documents, prose, with_conflicting_columns

LABELLED_TEXT_SCHEMA = "text string, lang string"


def make_labelled_texts(seed: int, per_language: int) -> list[tuple[str, str]]:
    rng = Random(seed)
    languages = [*SYLLABLES] * per_language
    return [
        (prose(rng, rng.randint(2, 60), language), language) for language in languages
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [(None, "aa"), ("", "aa"), ("bol dor", None)]
    return make_df(
        spark, LABELLED_TEXT_SCHEMA, make_labelled_texts(1, 150) + edge_cases
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    preds = identify_languages(
        make_df(spark, LABELLED_TEXT_SCHEMA, make_labelled_texts(2, 100)), model
    )
    accuracy, confidence = preds.agg(
        expr("avg(int(lang = lang_pred))"), avg("score")
    ).first()
    assert model.languages == tuple(SYLLABLES)
    assert accuracy >= 0.99 and abs(accuracy - confidence) < 0.03


def test_model_is_independent_of_partitioning(labelled, model):
    refit = fit_language_model(
        with_conflicting_columns(labelled, "label", "turn").repartition(5)
    )
    assert np.allclose(refit.weights, model.weights, atol=1e-4)
    assert refit.temperature == model.temperature


def test_l1_penalty_keeps_weak_feature_weights_at_zero():
    optimizer = FtrlConfig(l1=0.5)
    state = np.zeros((2, 2, 2))
    for _ in range(20):
        optimizer.learn(state, np.array([0, 1]), np.array([1.0, 0.01]), label=1)
    strong_weights, weak_weights = optimizer.weights(*state)
    assert strong_weights[1] > 0 > strong_weights[0] and not weak_weights.any()


def test_handles_edge_case_texts(spark, model):
    rng = Random(3)
    mostly_oo = prose(rng, 3000, "aa")[:200] + " " + prose(rng, 200_000, "oo")
    texts = [None, "", "12 + 3 …", "привет мир", mostly_oo, "KATANA RAMA"]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "lang_pred", "row"
    )
    preds = {row.doc_id: row for row in identify_languages(docs, model).collect()}
    assert [(preds[i].lang_pred, preds[i].score) for i in range(3)] == [
        ("und", 0.0)
    ] * 3
    assert preds[3].lang_pred in SYLLABLES and preds[3].score < 0.5
    assert [preds[4].lang_pred, preds[5].lang_pred] == ["oo", "aa"]
    duplicated_docs = docs.union(docs)
    assert_same_rows(
        filter_by_language_score(duplicated_docs, model),
        duplicated_docs.filter("doc_id > 3"),
    )


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_model = fit_language_model(make_df(spark, LABELLED_TEXT_SCHEMA, []))
    preds = identify_languages(documents(spark, ["kata"]), empty_model)
    assert_same_rows(preds, [(0, "kata", "und", 0.0)])
    assert identify_languages(documents(spark, []), model).isEmpty()
