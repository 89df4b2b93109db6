"""Queries that independently fit the same model must return consistent results, including on edge-case data."""

import pytest

from keepsight.modeling.fitting import LOGISTIC_REGRESSION, RANDOM_FOREST
from tests.support import pairwise_roc_auc, running_queries

QUERY_NAMES = (
    "forest_parameter_search",
    "train_and_evaluate",
    "score_accounts",
    "churn_driver_report",
    "random_forest",
    "stream_account_scoring",
    "forest_score_contributions",
    "permutation_importance",
    "feature_importance",
    "driver_stability_report",
)


@pytest.fixture(scope="module")
def result(spark, awkward_folder):
    with running_queries(spark, awkward_folder, QUERY_NAMES) as results:
        yield lambda name: results[name].result().to_pandas()


def get_reported_roc_auc(result, model, split):
    return (
        result("train_and_evaluate")
        .set_index(["model_name", "split_name"])
        .roc_auc[model, split]
    )


def get_bundle_scores(result, model):
    return result("score_accounts").set_index(["model_name", "account_id"]).loc[model]


def test_reported_roc_auc_matches_scores(result):
    splits = result("random_forest").groupby("split_name")
    validation = splits.get_group("validation")
    expected = pairwise_roc_auc(validation.label, validation.score)
    assert get_reported_roc_auc(result, RANDOM_FOREST, "validation") == pytest.approx(
        expected
    )
    for model in (LOGISTIC_REGRESSION, RANDOM_FOREST):
        test = get_bundle_scores(result, model).loc[splits.get_group("test").account_id]
        assert get_reported_roc_auc(result, model, "test") == pytest.approx(
            pairwise_roc_auc(test.label, test.score)
        )


def test_streaming_scores_match_batch_scores(result):
    stream_scores = (
        result("stream_account_scoring").set_index("account_id").sort_index()
    )
    batch_scores = get_bundle_scores(result, LOGISTIC_REGRESSION).sort_index()
    assert stream_scores.index.equals(
        batch_scores.index
    ) and stream_scores.columns.equals(batch_scores.columns)
    assert stream_scores.to_numpy() == pytest.approx(batch_scores.to_numpy(), abs=1e-9)


def test_contributions_sum_to_saved_forest_scores(result):
    by_account = result("forest_score_contributions").groupby("account_id")
    sums = by_account.contribution.sum() + by_account.base_score.first()
    assert sums.to_dict() == pytest.approx(
        get_bundle_scores(result, RANDOM_FOREST).score.to_dict()
    )


def test_permutation_baseline_matches_reported_test_roc_auc(result):
    baselines = result("permutation_importance").baseline_roc_auc.tolist()
    assert baselines == pytest.approx(
        [get_reported_roc_auc(result, RANDOM_FOREST, "test")] * 52
    )


def test_churn_driver_report_lists_top_features(result):
    ranking = result("feature_importance").sort_values("importance_rank").head(15)
    report = result("churn_driver_report").sort_values("importance_rank")
    assert report.importance_rank.tolist() == list(range(1, 16))
    assert report.feature.tolist() == ranking.feature.tolist()
    assert report.importance.tolist() == [
        round(importance, 3) for importance in ranking.importance
    ]


def test_stability_report_ranks_three_importance_measures_from_same_forest(result):
    report = result("driver_stability_report").set_index("feature").sort_index()
    importances = result("feature_importance").set_index("feature").importance
    contributions = result("forest_score_contributions")
    assert report.impurity_importance.sum() == pytest.approx(1)
    assert report.impurity_importance["industry"] == pytest.approx(
        importances.filter(regex="^industry_").sum()
    )
    assert (
        report.mean_drop.to_dict()
        == result("permutation_importance").set_index("feature").mean_drop.to_dict()
    )
    expected = contributions.contribution.abs().groupby(contributions.feature).mean()
    assert report.mean_abs_contribution.to_dict() == pytest.approx(expected.to_dict())
    measures = report.iloc[:, :3]
    ranks = report.iloc[:, 3:6]
    assert (
        measures.rank(method="first", ascending=False).to_numpy() == ranks.to_numpy()
    ).all()
    assert report.is_stable.equals(ranks.max(axis=1) <= 10)


def test_depth_search_excludes_test_split(result):
    depths = result("forest_parameter_search").set_index("max_depth").sort_index()
    refit_size = (result("random_forest").split_name != "test").sum()
    assert depths.evaluated_rows.to_dict() == dict.fromkeys([4, 6, 8], refit_size)
    assert depths.index[depths.is_best].tolist() == [depths.mean_roc_auc.idxmax()]
