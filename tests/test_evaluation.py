import json

import numpy as np
import pytest

from keepsight.core.runtime import create_local_dataframe
from keepsight.evaluation import comparison, decisions, ranking
from keepsight.evaluation.bootstrap import compute_bootstrap_intervals
from keepsight.evaluation.documents import build_model_documents
from keepsight.plans.report_files import write_metrics_report
from keepsight.queries import evaluation
from tests.support import assert_same_rows, collect_by_key, pairwise_roc_auc, run_sql

CASE_SCHEMA = "label int, score double"
LOG_SCHEMA = f"model_name string, split_name string, {CASE_SCHEMA}"
SEPARABLE_CASES = [(1, 0.9), (0, 0.4), (1, 0.6), (0, 0.2)]


def generate_noisy_cases(seed, size):
    rng = np.random.default_rng(seed)
    labels = (rng.random(size) < 0.3).astype(int)
    return labels, 1 / (1 + np.exp(0.5 - labels - rng.normal(size=size)))


def test_perfect_classifier_scores_one_on_all_metrics(spark):
    (metrics,) = comparison.evaluate(
        create_local_dataframe(spark, SEPARABLE_CASES, CASE_SCHEMA)
    ).collect()
    assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp) == (2, 0, 0, 2)
    assert {metrics[name] for name in comparison.METRIC_NAMES} == {1.0}


def test_ranking_metrics_handle_ties_and_missing_classes(spark):
    groups = {
        "mixed": [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)],
        "tied": [(0, 0.3), (1, 0.3), (0, 0.3), (0, 0.3)],
        "no positives": [(0, 0.2)],
        None: [(1, 0.2)],
    }
    rows = [(name, *case) for name, cases in groups.items() for case in cases]
    actual = collect_by_key(
        comparison.evaluate(
            create_local_dataframe(spark, rows, f"name string, {CASE_SCHEMA}"), ["name"]
        ),
        "name",
    )
    assert {
        name: (row.roc_auc, row.average_precision) for name, row in actual.items()
    } == {
        "mixed": (0.75, pytest.approx(5 / 6)),
        "tied": (0.5, 0.25),
        "no positives": (None, 0),
        None: (None, 1),
    }
    assert (
        actual["no positives"].precision,
        actual["no positives"].recall,
        actual["no positives"].f1,
    ) == (0, 0, 0)


@pytest.mark.parametrize(
    ("grid", "expected"),
    [((0.3, 0.5, 0.7), 0.5), ((0.6, 0.5), 0.6), (decisions.THRESHOLD_GRID, 0.41)],
)
def test_selects_first_threshold_with_best_f1(spark, grid, expected):
    sweep_df = decisions.threshold_sweep(
        create_local_dataframe(spark, SEPARABLE_CASES, CASE_SCHEMA), grid=grid
    )
    assert decisions.select_best_thresholds(sweep_df).collect() == [(expected, 1.0)]


def test_classification_report_for_known_confusion_matrix(spark):
    cases = [(0, 0.1)] * 71 + [(0, 0.5)] * 7 + [(1, 0.49)] * 10 + [(1, 0.9)] * 12
    report_df = decisions.classification_report(
        decisions.compute_threshold_metrics(
            create_local_dataframe(spark, cases, CASE_SCHEMA)
        )
    )
    assert {
        row_label: row[1:]
        for row_label, row in collect_by_key(report_df, "report_row").items()
    } == {
        "0": pytest.approx((0.8765, 0.9103, 0.8931, 78, 0.83), abs=5e-5),
        "1": pytest.approx((0.6316, 0.5455, 0.5854, 22, 0.83), abs=5e-5),
        "macro avg": pytest.approx((0.7541, 0.7279, 0.7392, 100, 0.83), abs=5e-5),
        "weighted avg": pytest.approx((0.8227, 0.83, 0.8254, 100, 0.83), abs=5e-5),
    }


def test_json_report_nests_metrics_by_model_and_overwrites_existing_file(
    spark, tmp_path
):
    rows = [("Modèle", "validation", *case) for case in SEPARABLE_CASES] + [
        ("Modèle", "test", 1, 0.41)
    ]
    documents = build_model_documents(
        comparison.compare_models(create_local_dataframe(spark, rows, LOG_SCHEMA))
    )
    path = tmp_path / "metrics.json"
    write_metrics_report(spark, {"old": {"padding": "x" * 10_000}}, str(path))
    write_metrics_report(spark, documents, str(path))

    report = json.loads(path.read_text(encoding="utf-8"))
    assert (report["random_state"], report["threshold_selection_metric"]) == (42, "f1")
    assert list(report["models"]) == ["Modèle"]
    model = report["models"]["Modèle"]
    assert (model["threshold"], model["validation_metrics"]["confusion_matrix"]) == (
        0.41,
        [[2, 0], [0, 2]],
    )
    assert (
        model["test_metrics"]["confusion_matrix"],
        model["test_metrics"]["roc_auc"],
    ) == ([[0, 0], [0, 1]], None)


def test_model_comparison_filters_to_test_split(spark, awkward_folder):
    rows = collect_by_key(
        evaluation.model_comparison(spark, awkward_folder, test_only=True),
        "model_name",
        "split_name",
    )
    assert set(rows) == {("usage_net", "test"), ("rules/v2", "test")}


def assert_within_ranking_error(estimates, exact):
    assert estimates.keys() == exact.keys()
    for group, row in exact.items():
        assert estimates[group].positive_count == row["positive_count"]
        assert estimates[group].roc_auc == pytest.approx(row["roc_auc"], abs=0.002)
        assert estimates[group].average_precision == pytest.approx(
            row["average_precision"], abs=0.01
        )


def test_approx_ranking_metrics_are_within_tolerance_even_for_clustered_scores(spark):
    labels, scores = generate_noisy_cases(1, 20_000)
    distributions = {
        "wide": scores,
        "bunched": 0.5 + scores * 1e-7,
        "coarse": scores.round(1),
    }
    rows = [
        (name, *case)
        for name, values in distributions.items()
        for case in zip(labels, values)
    ]
    cases_df = create_local_dataframe(spark, rows, f"name string, {CASE_SCHEMA}")
    exact = collect_by_key(ranking.compute_ranking_metrics(cases_df, ["name"]), "name")
    assert_within_ranking_error(
        collect_by_key(
            ranking.compute_approx_ranking_metrics(cases_df, ["name"]), "name"
        ),
        exact,
    )


def test_approx_ranking_metrics_are_within_tolerance_for_prediction_log(
    spark, awkward_folder
):
    keys = ["model_name", "split_name"]
    average_precisions = run_sql("average_precision", awkward_folder).drop(
        "positive_count"
    )
    exact = run_sql("roc_auc", awkward_folder).join(average_precisions, keys)
    assert_within_ranking_error(
        collect_by_key(evaluation.approx_ranking_metrics(spark, awkward_folder), *keys),
        {(row["model_name"], row["split_name"]): row for row in exact.to_pylist()},
    )


def test_bootstrap_intervals_match_numpy_resampling_regardless_of_batching(
    spark, configure
):
    labels, scores = generate_noisy_cases(2, 300)
    scores = np.where(scores < 0.4, 0.2, scores.round(2))
    rows = [("m", "test", *case) for case in zip(labels, scores)] + [
        ("m", "validation", *case) for case in SEPARABLE_CASES
    ]
    rows += [
        ("one class", "validation", 1, 0.5),
        ("one class", "test", 1, 0.5),
        ("untuned", "test", 1, 0.5),
    ]
    cases_df = create_local_dataframe(
        spark, [(*row, n) for n, row in enumerate(rows)], f"{LOG_SCHEMA}, id int"
    )
    intervals = compute_bootstrap_intervals(cases_df, "id").toArrow()

    def compute_metrics(indices):
        y_true = labels[indices]
        y_pred = scores[indices] >= 0.41
        f1 = 2 * (y_true * y_pred).sum() / (y_true.sum() + y_pred.sum())
        return {"f1": f1, "roc_auc": pairwise_roc_auc(y_true, scores[indices])}

    replicates = [
        compute_metrics(indices)
        for indices in np.random.default_rng(0).integers(0, 300, (3_000, 300))
    ]
    assert sorted(intervals["metric"].to_pylist()) == ["f1", "roc_auc"]
    for row in intervals.to_pylist():
        low, high = np.quantile(
            [replicate[row["metric"]] for replicate in replicates], [0.025, 0.975]
        )
        assert row["point_value"] == pytest.approx(
            compute_metrics(np.arange(300))[row["metric"]], abs=1e-12
        )
        assert (row["lower_bound"], row["upper_bound"]) == pytest.approx(
            (low, high), abs=(high - low) / 8
        )

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert_same_rows(
        compute_bootstrap_intervals(cases_df.repartition(3), "id"), intervals
    )


def test_bootstrap_point_estimates_match_model_comparison(spark, awkward_folder):
    test_rows = [
        row
        for row in run_sql("model_comparison", awkward_folder).to_pylist()
        if row["split_name"] == "test"
    ]
    intervals = collect_by_key(
        evaluation.bootstrap_metric_intervals(spark, awkward_folder),
        "model_name",
        "metric",
    )
    assert {key: row.point_value for key, row in intervals.items()} == pytest.approx(
        {
            (row["model_name"], metric): row[metric]
            for row in test_rows
            for metric in ("f1", "roc_auc")
        }
    )
    assert all(
        0 <= row.lower_bound < row.point_value < row.upper_bound <= 1
        for row in intervals.values()
    )
