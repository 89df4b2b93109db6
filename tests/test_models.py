"""Test model fitting, the training workflow and explainability on a small synthetic dataset with a known signal."""

import itertools
import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from keepsight.core.runtime import create_local_dataframe, materialize
from keepsight.evaluation import packed
from keepsight.evaluation.decisions import THRESHOLD_GRID
from keepsight.modeling import (
    contributions,
    fitting,
    forests,
    importance,
    logistic,
    trees,
    tuning,
)
from keepsight.modeling.bundles import (
    ModelBundle,
    bundle_path,
    load_bundles,
    save_bundles,
)
from keepsight.modeling.fitting import (
    FittingSet,
    get_design,
    fit_model,
    get_input_columns,
    random_forest,
    score,
)
from keepsight.modeling.logistic import PenalisedLogisticRegression
from keepsight.modeling.splitting import in_refit, stratified_split
from keepsight.modeling.training import train_and_evaluate
from keepsight.plans.report_files import write_importance_report
from tests.support import (
    assert_same_rows,
    collect_by_key,
    pairwise_roc_auc,
    plan_of,
    written_plans,
)


@pytest.fixture(scope="module")
def classifiers(spark):
    return {
        "Linear": PenalisedLogisticRegression(),
        "Small Forest": random_forest(tree_count=6, max_depth=5),
    }


@pytest.fixture(scope="module")
def rows(spark):
    """Generate accounts where low usage and the basic tier predict churn. Other features are uninformative."""
    rng = np.random.default_rng(5)
    records = []
    for key in range(400):
        usage = rng.gamma(2, 10)
        tier = rng.choice(["basic", "Basic", "pro", None])
        label = int(rng.logistic() < 1.5 - usage / 6 + 2 * (tier == "basic"))
        records.append(
            (
                key,
                label,
                usage if key % 17 else None,
                tier,
                rng.random(),
                1,
                None,
                key % 2 == 0,
            )
        )
    schema = "account_id int, label int, usage double, tier string, noise double, fixed int, blank int, flag boolean"
    return materialize(stratified_split(create_local_dataframe(spark, records, schema)))


@pytest.fixture(scope="module")
def run(rows, classifiers):
    return train_and_evaluate(rows, classifiers)


@pytest.fixture(scope="module")
def forest(run):
    return run.bundles["Small Forest"].model


def collect_labels_and_scores(model, rows):
    return np.array(score(model, rows, ["label"]).select("label", "score").collect()).T


def test_threshold_uses_train_fit_and_test_metrics_use_refit(rows, classifiers, run):
    def f1(labels, scores, threshold):
        return (
            2
            * labels[scores >= threshold].sum()
            / (labels.sum() + (scores >= threshold).sum())
        )

    train = FittingSet.of(rows.filter("split_name = 'train'"))
    for name, bundle in run.bundles.items():
        validation = collect_labels_and_scores(
            train.fit(classifiers[name]), rows.filter("split_name = 'validation'")
        )
        assert (
            bundle.threshold
            == THRESHOLD_GRID[np.argmax([f1(*validation, t) for t in THRESHOLD_GRID])]
        )
        assert bundle.validation_metrics["roc_auc"] == pytest.approx(
            pairwise_roc_auc(*validation)
        )

        test = collect_labels_and_scores(
            bundle.model, rows.filter("split_name = 'test'")
        )
        assert bundle.test_metrics["f1"] == pytest.approx(f1(*test, bundle.threshold))
        assert bundle.test_metrics["roc_auc"] > 0.7
        assert get_design(bundle.model) != train.preprocessor.design

    with pytest.raises(TypeError, match="no probabilities"):
        train.fit(LinearSVC(maxIter=1))


def test_refit_is_independent_of_test_split_row_order_and_partitioning(
    rows, classifiers, forest
):
    refit_model = fit_model(
        rows.filter(in_refit()).orderBy("noise").repartition(3),
        classifiers["Small Forest"],
    )
    assert_same_rows(
        score(refit_model, rows, ["account_id"]), score(forest, rows, ["account_id"])
    )


def test_vectorised_forest_scoring_matches_spark_ml_exactly(rows, forest):
    edge_df = rows.withColumns(
        {
            "tier": when(col("flag"), "unseen"),
            "usage": when(col("noise") < 0.5, math.inf),
        }
    )
    accounts = rows.union(edge_df)
    scores = score(forest, accounts, ["account_id"]).drop("prediction")
    expected = fitting.score_vectors(
        forest, forest.stages[0].transform(accounts), ["account_id"]
    )
    assert plan_of(scores).count("ArrowEvalPython") == 1
    assert sorted(scores.collect()) == sorted(expected.collect())
    assert score(forest, rows.filter("account_id < 0"), []).collect() == []


def test_fitting_requires_both_classes(rows):
    with pytest.raises(ValueError, match="both churned and retained"):
        FittingSet.of(rows.filter("label = 0"))


def test_loaded_bundles_reproduce_scores_on_unlabelled_data(spark, tmp_path, rows, run):
    save_bundles(spark, run.bundles.values(), str(tmp_path))
    paths = [bundle_path(str(tmp_path), name) for name in run.bundles]
    unseen_df = rows.drop("label").withColumn("tier", when(col("flag"), "unseen"))
    for loaded, original in zip(
        load_bundles(spark, str(tmp_path)), run.bundles.values(), strict=True
    ):
        assert vars(loaded) | {"model": None} == vars(original) | {"model": None}
        assert_same_rows(loaded.score(unseen_df), original.score(unseen_df))

    metadata_path = Path(paths[0], "bundle.json")
    stale_metadata = json.loads(metadata_path.read_text()) | {
        "model": "an earlier model"
    }
    metadata_path.with_name(".bundle.json.crc").unlink()
    metadata_path.write_text(json.dumps(stale_metadata))
    with pytest.raises(ValueError, match="not saved completely"):
        ModelBundle.load(spark, paths[0])


def test_loads_bundles_from_latest_run_only(spark, tmp_path, run):
    old, new = (replace(run.bundles["Linear"], name=name) for name in ("Old", "New"))
    with pytest.raises(FileNotFoundError):
        load_bundles(spark, str(tmp_path))
    save_bundles(spark, [old], str(tmp_path))
    save_bundles(spark, [new], str(tmp_path))
    assert [bundle.name for bundle in load_bundles(spark, str(tmp_path))] == ["New"]

    replace(run.bundles["Small Forest"], name="New").save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not saved completely"):
        load_bundles(spark, str(tmp_path))


def test_regression_raises_when_not_converged(rows):
    with pytest.raises(ValueError, match="not converged in 1 iterations"):
        fit_model(rows, PenalisedLogisticRegression(max_iterations=1))


def test_only_tree_models_have_importances(spark, tmp_path, run):
    models = {name: bundle.model for name, bundle in run.bundles.items()}
    importances = collect_by_key(
        importance.feature_importances(spark, models), "feature"
    )
    assert set(importances) == {
        "usage",
        "noise",
        "fixed",
        "tier_Basic",
        "tier_basic",
        "tier_pro",
        "flag",
    }
    assert sum(row.importance for row in importances.values()) == pytest.approx(1)
    assert (importances["usage"].importance_rank, importances["fixed"].importance) == (
        1,
        0,
    )

    empty_df = importance.feature_importances(spark, {"Linear": models["Linear"]})
    write_importance_report(empty_df, str(tmp_path / "a.csv"))
    assert (tmp_path / "a.csv").read_text() == "model,feature,importance\n"


def test_driver_summary_compares_raw_means_and_category_proportions(rows, forest):
    features = rows.withColumn("churn_flag", col("label") == 1)
    summary = collect_by_key(
        importance.driver_summary(forest, features, listed=7, contrasted=6), "feature"
    )
    for feature, expr in {
        "usage": "usage",
        "tier_basic": "int(tier = 'basic')",
    }.items():
        means = dict(rows.groupBy("label").agg(F.expr(f"avg({expr})")).collect())
        expected = (means[0], means[1], means[1] - means[0], means[1] / means[0])
        assert summary[feature][3:] == tuple(round(value, 3) for value in expected)
    assert summary["fixed"] == (7, "fixed", 0, None, None, None, None)


@pytest.mark.parametrize("name", ["Linear", "Small Forest"])
def test_permutation_importance_matches_manual_permutation(spark, rows, run, name):
    model = run.bundles[name].model
    test_df = rows.filter("split_name = 'test'")
    drops = collect_by_key(
        importance.permutation_importance(model, test_df, repeats=2, seed=9), "feature"
    )
    assert (
        drops["fixed"][1:]
        == drops["blank"][1:]
        == (drops["usage"].baseline_roc_auc, 0, 0)
    )
    assert set(sorted(drops, key=lambda feature: drops[feature].mean_drop)[-2:]) == {
        "usage",
        "tier",
    }

    targets, *permutations = (
        test_df.orderBy(F.expr(f"xxhash64(9, {n}, account_id)")).collect()
        for n in range(3)
    )
    baseline = pairwise_roc_auc(*collect_labels_and_scores(model, test_df))
    for feature in ("usage", "tier"):
        expected_drops = []
        for sources in permutations:
            permuted = [
                (row.asDict() | {feature: source[feature]}).values()
                for row, source in zip(targets, sources)
            ]
            labels_and_scores = collect_labels_and_scores(
                model, create_local_dataframe(spark, permuted, rows.schema)
            )
            expected_drops.append(baseline - pairwise_roc_auc(*labels_and_scores))
        assert drops[feature][1:] == pytest.approx(
            (baseline, np.mean(expected_drops), np.std(expected_drops))
        )


def test_forest_permutation_matches_generic_path_without_materializing_rows_per_feature(
    rows, forest, monkeypatch
):
    monkeypatch.setattr(packed, "_CASES_PER_BAND", 30)
    with written_plans(lambda df: df.count()) as row_counts:
        drops = importance.permutation_importance(forest, rows, repeats=2).collect()
    assert max(row_counts) == 2 * rows.count()
    single_class_drops = importance.permutation_importance(
        forest, rows.filter("label = 1"), repeats=1
    )
    assert {row[1:] for row in single_class_drops.collect()} == {(None, None, None)}

    monkeypatch.setattr(importance, "is_forest", lambda model: False)
    assert drops == importance.permutation_importance(forest, rows, repeats=2).collect()


def compute_conditional_expectation(nodes, node, values, known):
    """Return a tree's expected score given the `known` feature indices, averaging other splits by training weight."""
    if node.leftChild < 0:
        return node.impurityStats[1] / sum(node.impurityStats)
    left = nodes[node.leftChild]
    right = nodes[node.rightChild]
    left_weight = sum(left.impurityStats) / sum(node.impurityStats)
    if node.split.featureIndex in known:
        left_weight = (
            values[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        )
    left_score, right_score = (
        compute_conditional_expectation(nodes, child, values, known)
        for child in (left, right)
    )
    return left_weight * left_score + (1 - left_weight) * right_score


def test_forest_contributions_match_brute_force_shapley_values(
    spark, tmp_path, rows, forest
):
    actual = collect_by_key(
        contributions.forest_contributions(forest, rows), "account_id", "feature"
    )
    inputs = get_input_columns(rows)
    spans = get_design(forest).spans()
    for key, row in collect_by_key(
        score(forest, rows, ["account_id"]), "account_id"
    ).items():
        reconstructed_score = actual[key, "usage"].base_score + sum(
            actual[key, name].contribution for name in inputs
        )
        assert (reconstructed_score, actual[key, "usage"].score) == pytest.approx(
            (row.score, row.score)
        )

    forest.stages[-1].save(str(tmp_path / "forest"))
    trees = {}
    for tree_id, node in spark.read.parquet(str(tmp_path / "forest/data")).collect():
        trees.setdefault(tree_id, {})[node.id] = node

    def evaluate(values, coalition):
        known = {index for name in coalition for index in spans.get(name, ())}
        return np.mean(
            [
                compute_conditional_expectation(nodes, nodes[0], values, known)
                for nodes in trees.values()
            ]
        )

    vectors = forest.stages[0].transform(rows.filter("account_id < 3"))
    for key, values in vectors.select("account_id", "features").collect():
        for name in inputs:
            others = [other for other in inputs if other != name]
            weighted_marginals = [
                (evaluate(values, (*coalition, name)) - evaluate(values, coalition))
                / math.comb(len(others), size)
                for size in range(len(inputs))
                for coalition in itertools.combinations(others, size)
            ]
            assert actual[key, name].contribution == pytest.approx(
                sum(weighted_marginals) / len(inputs), abs=1e-12
            )


def test_per_branch_shapley_values_match_per_leaf_on_large_batches(
    spark, rows, forest, monkeypatch
):
    class WriteCountingArray(np.ndarray):
        additions = 0

        def __setitem__(self, index, values):
            self.additions += 1
            super().__setitem__(index, values)

    inputs = get_input_columns(rows)
    quadrature = (np.array([0.25, 0.75]), np.array([0.5, 0.5]))
    codes = np.tile(
        np.array([row.codes for row in get_design(forest).encode(rows).collect()]).T, 50
    )

    def compute_shapley_totals():
        totals = np.zeros((len(inputs), codes.shape[1])).view(WriteCountingArray)
        for tree in forests._load_indexed_trees(spark, forest, inputs):
            forests._add_tree_shapley(totals, tree, codes, quadrature)
        return totals

    per_branch = compute_shapley_totals()
    monkeypatch.setattr(forests, "_TABULATED_SPLITS", 0)
    per_leaf = compute_shapley_totals()
    assert np.abs(np.asarray(per_branch) - np.asarray(per_leaf)).max() < 1e-12
    assert per_branch.additions < per_leaf.additions / 2


def test_cross_validation_scores_each_row_once_out_of_fold(rows):
    def search(df):
        return collect_by_key(
            tuning.forest_depth_search(df, (0, 9), 2, random_forest(tree_count=5)),
            "max_depth",
        )

    cv_results = search(rows)
    assert cv_results[0] == (0, 400, 0.5, 0.5, 0.5, False)
    assert cv_results[9].is_best and cv_results[9].min_roc_auc > 0.65
    assert search(rows.select("account_id", "label", "noise"))[9].mean_roc_auc < 0.6


def test_depth_search_fits_once_per_fold_and_matches_separate_fits(rows, monkeypatch):
    forest = random_forest(tree_count=8)
    depths = []
    fit = FittingSet.fit
    monkeypatch.setattr(
        FittingSet,
        "fit",
        lambda self, clf: depths.append(clf.getMaxDepth()) or fit(self, clf),
    )
    shared_fit_results = sorted(
        tuning.forest_depth_search(rows, (1, 4, 6), 2, forest).collect()
    )
    assert depths == [6, 6]
    assert not tuning._is_top_of_deeper_forest(random_forest(), depth=6, width=60_000)

    monkeypatch.setattr(tuning, "_is_top_of_deeper_forest", lambda *args: False)
    assert shared_fit_results == sorted(
        tuning.forest_depth_search(rows, (1, 4, 6), 2, forest).collect()
    )


def test_permuted_scores_deduplicate_splits_and_match_manual_substitution(
    spark, rows, forest
):
    codes = np.array([row.codes for row in get_design(forest).encode(rows).take(101)]).T
    permuted_codes = codes[:, ::-1]
    fitted_trees = trees.extract_trees(spark, forest)
    doubled = trees.Forest.of(fitted_trees * 2)
    assert (
        len(doubled.splits)
        == len(trees.Forest.of(fitted_trees).splits)
        < sum(len(t.low) for t in fitted_trees)
    )
    for index, scores in enumerate(
        trees.permuted_scores(doubled, codes, permuted_codes)
    ):
        substituted = np.where(
            np.arange(len(codes))[:, None] == index, permuted_codes, codes
        )
        assert (
            scores.tolist()
            == trees.permuted_scores(doubled, substituted, substituted)[-1].tolist()
        )


def test_narrow_regression_uses_one_pass_per_iteration_and_matches_wide_solver(
    rows, monkeypatch
):
    fitting_set = FittingSet.of(rows.withColumn("always", lit(True)))
    passes = []
    derivatives = logistic._loss_derivatives
    monkeypatch.setattr(
        logistic,
        "_loss_derivatives",
        lambda *args: passes.append(1) or derivatives(*args),
    )
    narrow = fitting_set.fit(PenalisedLogisticRegression()).stages[-1].fitted
    assert (
        narrow.iterations
        < len(passes)
        <= narrow.iterations + 1 + len(logistic._STEP_LENGTHS)
    )
    assert narrow.coefficients[-1] == 0

    monkeypatch.setattr(logistic, "_MAX_DENSE_WIDTH", 0)
    # Spark's ridge solution is only exact without constant columns, so omit them (their coefficients are 0).
    wide = (
        fit_model(rows.drop("fixed"), PenalisedLogisticRegression()).stages[-1].fitted
    )
    assert narrow.iterations == wide.iterations
    assert narrow.coefficients == pytest.approx(
        [*wide.coefficients[:2], 0, *wide.coefficients[2:], 0], abs=1e-9
    )
    assert (narrow.intercept, narrow.objective) == pytest.approx(
        (wide.intercept, wide.objective), abs=1e-9
    )


def test_regression_scoring_skips_vector_assembly_and_matches_vector_scores(rows, run):
    linear = run.bundles["Linear"].model
    accounts = rows.union(rows.withColumn("tier", when(col("flag"), "unseen")))
    scores = score(linear, accounts, ["account_id"]).drop("prediction")
    expected = fitting.score_vectors(
        linear, linear.stages[0].transform(accounts), ["account_id"]
    )
    assert "UDF" not in plan_of(scores) and "lambdafunction" not in plan_of(scores)
    assert sorted(scores.collect()) == sorted(expected.collect())


def test_forest_scoring_evaluates_each_distinct_split_once_per_batch(
    spark, rows, forest, monkeypatch
):
    expected = dict(
        fitting.score_vectors(
            forest, forest.stages[0].transform(rows), ["account_id"]
        ).collect()
    )
    accounts = get_design(forest).encode(rows).take(13)
    ensemble = trees.Forest.of(trees.extract_trees(spark, forest))
    comparisons, packbits = [], np.packbits
    monkeypatch.setattr(
        np, "packbits", lambda mask: comparisons.append(mask) or packbits(mask)
    )
    scores = ensemble.scores(np.array([row.codes for row in accounts]).T)
    assert scores.tolist() == [expected[row.account_id] for row in accounts]
    assert len(comparisons) == len(ensemble.splits)
