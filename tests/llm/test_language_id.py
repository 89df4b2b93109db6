import numpy as np
import pytest

from keepsight.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_document_rows,
    prose,
    canonicalize_rows,
    with_conflicting_columns,
)
from tests.support import plan_of

KNOWN_LANGUAGES = ("east", "north", "south")
TO_CYRILLIC = {
    letter: letter - ord("a") + ord("а") for letter in range(ord("a"), ord("z") + 1)
}
TRAINING_ROWS = [
    (seed, prose(seed, 5 + seed * 4, language), language, None)
    for language in KNOWN_LANGUAGES
    for seed in range(60)
]
TRAINING_ROWS += [
    (seed, prose(seed, 90, "east").translate(TO_CYRILLIC), "east", None)
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS))


def predict_languages(spark, model, texts):
    rows = identify_languages(
        documents(spark, make_document_rows(texts, lang="misleading")), model
    ).collect()
    return [(row.lang_pred, row.rejected) for row in sorted(rows)]


def test_identifies_and_accepts_unseen_texts_of_varying_length(spark, model):
    cases = [
        (language, prose("unseen", word_count, language))
        for language in KNOWN_LANGUAGES
        for word_count in (4, 12, 100, 5000)
    ]
    assert predict_languages(spark, model, [text for _, text in cases]) == [
        (language, False) for language, _ in cases
    ]


def test_second_script_gets_separate_centroid(spark, model):
    unseen_df = documents(
        spark, make_document_rows([prose("unseen", 200, "east").translate(TO_CYRILLIC)])
    )
    single_centroid_model = fit_language_model(
        documents(spark, TRAINING_ROWS), centroids_per_language=1
    )
    prediction, baseline = (
        identify_languages(unseen_df, fitted).first()
        for fitted in (model, single_centroid_model)
    )
    assert (prediction.lang_pred, prediction.rejected) == ("east", False)
    assert prediction.score > 2 * baseline.score
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=0), 1, rtol=1e-4)


def test_unknown_languages_are_rejected_but_report_nearest_language(spark, model):
    predictions = predict_languages(
        spark, model, [prose(1, 200, "west"), "中文的句子 " * 50, "qqq " * 300]
    )
    assert all(
        language in KNOWN_LANGUAGES and rejected for language, rejected in predictions
    )


def test_prediction_uses_full_text(spark, model):
    assert (
        predict_languages(
            spark, model, [prose(0, 400, "south") + " " + prose(0, 20_000, "east")]
        )[0][0]
        == "east"
    )


def test_classifies_all_edge_case_documents_without_shuffle(spark, model):
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)), model
    )
    rows = predictions_df.collect()
    assert canonicalize_rows(row[:4] for row in rows) == canonicalize_rows(
        EDGE_CASE_DOCUMENTS
    ) and "Exchange" not in plan_of(predictions_df)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in KNOWN_LANGUAGES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_training_ignores_duplicate_unlabeled_and_non_alphabetic_rows(spark, model):
    invalid_rows = [
        (1, None, "north", None),
        (2, "123", "digits", None),
        (None, prose(0, 50, "west"), None, None),
    ]
    retrained_model = fit_language_model(
        with_conflicting_columns(
            documents(spark, TRAINING_ROWS * 2 + invalid_rows)
        ).repartition(3)
    )
    assert retrained_model.languages == list(KNOWN_LANGUAGES)
    np.testing.assert_array_equal(retrained_model.centroids, model.centroids)


def test_sample_is_capped_per_language_and_retains_rare_language(spark, as_if_large):
    rows = [*TRAINING_ROWS, (0, prose(0, 100, "west"), "west", None)]
    capped_model = fit_language_model(documents(spark, rows), max_texts_per_language=15)
    assert (capped_model.languages, capped_model.owners) == (
        [*KNOWN_LANGUAGES, "west"],
        [0, 1, 2, 3],
    )
    assert capped_model.idf.max() == pytest.approx(1 + np.log(1 + 3 * 15 + 1))


@pytest.mark.parametrize("limit", [1, 15, 70])
def test_duplicate_and_non_alphabetic_texts_do_not_count_toward_sample_limit(
    spark, limit
):
    noise_rows = [TRAINING_ROWS[0]] * 3000 + [
        (n, f"{n} + 1", "north", None) for n in range(3000)
    ]
    baseline_model, noisy_model = (
        fit_language_model(documents(spark, rows), max_texts_per_language=limit)
        for rows in (TRAINING_ROWS, TRAINING_ROWS + noise_rows)
    )
    assert noisy_model.idf.max() == pytest.approx(
        1 + np.log(1 + min(limit, 80) + 2 * min(limit, 60))
    )
    np.testing.assert_array_equal(noisy_model.centroids, baseline_model.centroids)


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="centroids of 3 languages"):
        fit_language_model(documents(spark, TRAINING_ROWS), max_model_bytes=2 * 1024**2)


def test_handles_empty_inputs(spark, model, no_documents):
    assert identify_languages(no_documents, model).collect() == []
    assert predict_languages(
        spark, fit_language_model(no_documents), ["some text"]
    ) == [("und", True)]
