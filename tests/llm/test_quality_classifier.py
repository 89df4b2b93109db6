import numpy as np
import pytest

from keepsight.core.runtime import create_local_dataframe
from keepsight.llm.additive_model import BoostingConfig, fit_additive_model
from keepsight.llm.quality_classifier import (
    FEATURES,
    fit_quality_model,
    measure,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_document_rows,
    prose,
    canonicalize_rows,
    with_conflicting_columns,
)
from tests.support import plan_of

# Every third text is deliberately corrupted with one of three synthetic transformations.
TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", "$$$ "),
    str.upper,
    lambda text: text[:40] + " again" * 100,
)
TEXTS = [
    prose(seed) if seed % 3 else TEXT_CORRUPTIONS[seed // 3 % 3](prose(seed))
    for seed in range(240)
]
LABELS = [(seed, int(seed % 3 > 0)) for seed in range(180)]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, make_document_rows(TEXTS)), labels(spark, LABELS)
    )


def test_learning_xor_requires_pairwise_interaction_term():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    targets = ((features[:, 1] > 0.2) != (features[:, 3] > -0.1)).astype(float)

    def fit_and_evaluate(pairs):
        fitted_model = fit_additive_model(
            features[:2000], targets[:2000], BoostingConfig(pairs=pairs)
        )
        return fitted_model, np.mean(
            (fitted_model.probabilities(features[2000:]) > 0.5) == targets[2000:]
        )

    assert fit_and_evaluate(pairs=0)[1] < 0.65
    fitted_model, accuracy = fit_and_evaluate(pairs=1)
    assert fitted_model.terms[-1].features == (1, 3)
    assert accuracy > 0.9


def test_score_is_sigmoid_of_intercept_plus_term_contributions(model):
    row = measure(TEXTS[3])
    contributions = [
        term.table[
            tuple(
                sum(edges < row[feature])
                for feature, edges in zip(term.features, term.edges)
            )
        ]
        for term in model.terms
    ]
    assert model.probabilities(np.array([row]))[0] == pytest.approx(
        1 / (1 + np.exp(-model.intercept - sum(contributions)))
    )


def test_extracts_features_from_short_text():
    features = dict(zip(FEATURES, measure("Go go go!\n\n$1 ok\n$1 ok"), strict=True))
    assert (features["distinct_word_share"], features["repeated_line_share"]) == (
        5 / 7,
        1 / 3,
    )
    assert (features["symbol_share"], features["finished_line_share"]) == (
        2 / 22,
        1 / 3,
    )
    assert not any(measure(""))


def test_classifies_unseen_documents_using_full_text(spark, model):
    text_with_corrupted_tail = prose("late", 300) + " again" * 3000
    scored_df = score_quality(
        documents(spark, make_document_rows([*TEXTS[180:], text_with_corrupted_tail])),
        model,
    )
    assert all(
        (row.score >= 0.7) == (row.doc_id % 3 > 0) for row in scored_df.collect()
    )
    assert "Exchange" not in plan_of(scored_df)


def test_scores_all_edge_case_documents(spark, model):
    rows = score_quality(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)), model
    ).collect()
    assert canonicalize_rows(row[:4] for row in rows) == canonicalize_rows(
        EDGE_CASE_DOCUMENTS
    )
    for row in rows:
        assert (
            0
            <= row.score
            == model.probabilities(np.array([measure(row.text or "")]))[0]
            <= 1
        )
        assert row.label == "mine"


def test_training_ignores_invalid_and_duplicate_labels(spark, model):
    documents_df = with_conflicting_columns(
        documents(spark, make_document_rows(TEXTS) * 2 + EDGE_CASE_DOCUMENTS)
    ).repartition(3)
    retrained_model = fit_quality_model(
        documents_df,
        labels(spark, LABELS * 2 + [(None, 0), (200, None), (201, 7), (9999, 0)]),
    )
    assert all(
        np.array_equal(new.table, old.table)
        for new, old in zip(retrained_model.terms, model.terms, strict=True)
    )


def test_training_sample_is_capped(spark):
    positive_labels_df = labels(spark, [(doc_id, 1) for doc_id in range(200)])
    fitted_model = fit_quality_model(
        documents(spark, make_document_rows(TEXTS)),
        positive_labels_df,
        max_training_rows=9,
    )
    assert fitted_model.intercept == pytest.approx(np.log(10))


def test_handles_empty_inputs(spark, no_documents):
    untrained_model = fit_quality_model(no_documents, labels(spark, []))
    assert score_quality(no_documents, untrained_model).collect() == []
    assert (
        score_quality(documents(spark, make_document_rows(["text"])), untrained_model)
        .first()
        .score
        == 0.5
    )
