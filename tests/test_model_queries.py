"""Test the modelling queries with production settings against a reference solver and holdout metrics."""

import csv
import json
from datetime import date

import numpy as np
import pytest

from keepsight.evaluation.decisions import THRESHOLD_GRID
from keepsight.modeling.fitting import LOGISTIC_REGRESSION, RANDOM_FOREST
from keepsight.plans import models as jobs
from keepsight.queries import models
from tests.support import collect_by_key, pairwise_roc_auc, run_sql, running_queries


class NewtonSolver:
    """NumPy reference solver for class-balanced, L2-penalised logistic regression on a folder's training rows."""

    def __init__(self, folder):
        design = run_sql("design_matrix", folder).to_pandas()
        self.keys, self.labels, self.fitting = (
            design[name].to_numpy() for name in design.columns[:3]
        )
        self.inputs = np.column_stack(
            [np.ones(len(design)), np.stack(design["features"])]
        )
        self._x, self._y = self.inputs[self.fitting], self.labels[self.fitting]
        self._weights = len(self._y) / (2 * np.bincount(self._y)[self._y])

    def objective(self, coefs, c):
        losses = np.logaddexp(0, (1 - 2 * self._y) * (self._x @ coefs))
        return c * self._weights @ losses + coefs[1:] @ coefs[1:] / 2

    def solve(self, c):
        coefs = np.zeros(self._x.shape[1])
        penalty = np.diag(np.arange(len(coefs)) > 0)
        for _ in range(60):
            scores = 1 / (1 + np.exp(-self._x @ coefs))
            gradient = (
                c * self._x.T @ (self._weights * (scores - self._y)) + penalty @ coefs
            )
            hessian = (
                c * (self._x.T * self._weights * scores * (1 - scores)) @ self._x
                + penalty
            )
            coefs -= np.linalg.solve(hessian, gradient) / 2
        return coefs


@pytest.fixture(scope="module")
def solver(sample_folder):
    return NewtonSolver(sample_folder)


def compute_roc_auc(rows):
    return pairwise_roc_auc([row.label for row in rows], [row.score for row in rows])


def test_logistic_regression_converges_to_reference_minimum(
    spark, sample_folder, solver
):
    rows = (
        models.logistic_regression(spark, sample_folder)
        .orderBy("feature_index")
        .collect()
    )
    names = (
        run_sql("design_columns", sample_folder)
        .sort_by("feature_index")["feature"]
        .to_pylist()
    )
    assert [row.feature for row in rows] == ["(intercept)", *names]
    coefs = np.array([row.coefficient for row in rows])
    assert rows[0].objective == pytest.approx(solver.objective(coefs, 1), rel=1e-7)
    assert rows[0].objective == pytest.approx(
        solver.objective(solver.solve(1), 1), rel=1e-7
    )


def test_regularization_path_matches_reference_solver(spark, sample_folder, solver):
    path = collect_by_key(
        models.regularization_path(spark, sample_folder), "c_exponent"
    )
    assert sorted(path) == [-3, -2, -1, 0, 1]
    for exponent, row in path.items():
        coefs = solver.solve(10.0**exponent)
        holdout_auc = pairwise_roc_auc(
            solver.labels[~solver.fitting], solver.inputs[~solver.fitting] @ coefs
        )
        assert row.objective == pytest.approx(
            solver.objective(coefs, 10.0**exponent), rel=1e-7
        )
        assert row.coefficient_norm == pytest.approx(
            np.linalg.norm(coefs[1:]), rel=1e-3
        )
        assert row.holdout_roc_auc == pytest.approx(holdout_auc, rel=1e-3)


def test_linear_contributions_sum_to_log_odds(spark, sample_folder, solver):
    contributions = (
        models.linear_score_contributions(spark, sample_folder).toArrow().to_pandas()
    )
    by_feature = contributions.pivot(
        index="account_id", columns="feature", values="contribution"
    ).loc[solver.keys]
    scores = contributions.groupby("account_id")["score"].first().loc[solver.keys]
    (base_log_odds,) = contributions["base_log_odds"].unique()
    assert by_feature.shape[1] == 52
    np.testing.assert_allclose(
        1 / (1 + np.exp(-base_log_odds - by_feature.sum(axis=1))), scores, atol=1e-9
    )
    np.testing.assert_allclose(by_feature[solver.fitting].mean(), 0, atol=1e-9)
    np.testing.assert_allclose(
        scores, 1 / (1 + np.exp(-solver.inputs @ solver.solve(1))), atol=1e-3
    )


def test_custom_classifier_generalises_to_holdout_accounts(spark, sample_folder):
    rows = collect_by_key(
        models.custom_classifier(spark, sample_folder), "account_id"
    ).values()
    assert all(row.prediction == (row.score >= 0.5) for row in rows)
    assert compute_roc_auc([row for row in rows if row.split_name != "train"]) > 0.6


def test_training_writes_reports_and_bundles_that_score_all_accounts(
    spark, tmp_path, sample_folder
):
    metrics = collect_by_key(
        jobs.train_models(spark, sample_folder, str(tmp_path)).metrics,
        "model_name",
        "split_name",
    )
    report = json.loads((tmp_path / jobs.METRICS_REPORT).read_text())["models"]
    splits = {
        row["split_name"]: row
        for row in run_sql("split_overview", sample_folder).to_pylist()
    }
    assert len(metrics) == 4
    for (name, split), row in metrics.items():
        assert (row.row_count, row.positive_count) == (
            splits[split]["row_count"],
            splits[split]["churned_count"],
        )
        assert (
            row.threshold == report[name]["threshold"]
            and row.threshold in THRESHOLD_GRID
        )
        assert row.roc_auc == report[name][f"{split}_metrics"]["roc_auc"] > 0.6

    with open(tmp_path / jobs.IMPORTANCE_REPORT, encoding="utf-8", newline="") as file:
        records = list(csv.DictReader(file))
    importances = [float(record["importance"]) for record in records]
    assert {record["model"] for record in records} == {RANDOM_FOREST}
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)

    paths = (
        str(tmp_path / name)
        for name in (jobs.MODELS_FOLDER, jobs.FEATURE_TABLE, "scores")
    )
    scores = collect_by_key(
        jobs.score_accounts(spark, *paths), "account_id", "model_name"
    ).values()
    assert len(scores) == 2 * sum(row["row_count"] for row in splits.values())
    assert all(
        row.prediction == (row.score >= report[row.model_name]["threshold"])
        for row in scores
    )
    for name in (LOGISTIC_REGRESSION, RANDOM_FOREST):
        assert compute_roc_auc([row for row in scores if row.model_name == name]) > 0.7


def test_roc_auc_on_ten_thousand_accounts(spark, large_sample_folder):
    names = ("train_and_evaluate", "out_of_time_backtest")
    with running_queries(spark, large_sample_folder, names) as results:
        holdout_metrics, backtest_metrics = (
            results[name].result().to_pandas() for name in names
        )
    assert holdout_metrics[holdout_metrics.split_name == "test"].roc_auc.min() > 0.72
    assert backtest_metrics[backtest_metrics.split_name == "test"].roc_auc.min() > 0.6


def test_backtest_validates_on_middle_cutoff(spark, sample_folder):
    metrics = collect_by_key(
        models.out_of_time_backtest(spark, sample_folder), "model_name", "split_name"
    )
    labels = run_sql("features_at_fixed_cutoff", sample_folder)["label"].to_pylist()
    for name in (LOGISTIC_REGRESSION, RANDOM_FOREST):
        validation = metrics[name, "validation"]
        test = metrics[name, "test"]
        assert (validation.row_count, validation.positive_count) == (
            len(labels),
            sum(labels),
        )
        assert test.threshold == validation.threshold and test.roc_auc > 0.5
    with pytest.raises(ValueError, match="at least the horizon"):
        jobs.backtest(
            spark, sample_folder, [date(2024, month, 1) for month in (1, 2, 3)]
        )
