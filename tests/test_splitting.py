from collections import Counter

import numpy as np
import pytest

from keepsight.core.runtime import create_local_dataframe
from keepsight.modeling.splitting import (
    SplitPlan,
    to_labelled,
    stratified_folds,
    stratified_split,
    with_balanced_weights,
)
from keepsight.plans.feature_tables import export_training_set
from keepsight.queries import preparation
from tests.support import assert_same_rows, collect_by_key, run_sql


def accounts(spark, count, churned):
    return spark.range(count).selectExpr(
        "id AS account_id", f"int(id < {churned}) AS label"
    )


def test_features_exclude_identifiers_and_label_leaking_columns(spark):
    schema = "account_id int, account_name string, signup_date string, snapshot_date string, churn_flag boolean, a int"
    df = to_labelled(
        create_local_dataframe(
            spark, [(1, "x", "d", "d", True, 5), (2, "y", "d", "d", False, 6)], schema
        )
    )
    assert (df.columns, df.collect()) == (
        ["account_id", "label", "a"],
        [(1, 1, 5), (2, 0, 6)],
    )


@pytest.mark.parametrize(
    ("count", "churned", "sizes", "churned_sizes"),
    [
        (500, 110, [300, 100, 100], [66, 22, 22]),
        (10, 5, [6, 2, 2], [3, 1, 1]),
        (4, 1, [2, 1, 1], [1, 0, 0]),
        (7, 7, [4, 1, 2], [4, 1, 2]),
        (1, 0, [0, 0, 1], [0, 0, 0]),
        (0, 0, [0, 0, 0], [0, 0, 0]),
        (50_001, 12_345, [30_000, 10_000, 10_001], [7_407, 2_469, 2_469]),
    ],
)
def test_split_sizes_are_exact(spark, count, churned, sizes, churned_sizes):
    rows = (
        stratified_split(accounts(spark, count, churned))
        .groupBy("split_name", "label")
        .count()
        .collect()
    )
    actual = Counter({(name, label): size for name, label, size in rows})
    split_names = ("train", "validation", "test")
    assert [actual[name, 0] + actual[name, 1] for name in split_names] == sizes
    assert [actual[name, 1] for name in split_names] == churned_sizes


def test_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    def get_test_ids(df, plan=SplitPlan()):
        return set(
            collect_by_key(
                stratified_split(df, plan).filter("split_name = 'test'"), "account_id"
            )
        )

    accounts_df = accounts(spark, 2_000, 0)
    test_ids = get_test_ids(accounts_df)
    assert test_ids == get_test_ids(accounts_df.repartition(7))
    assert (
        len(test_ids & get_test_ids(accounts_df, SplitPlan(seed=1))) < len(test_ids) / 3
    )
    assert np.mean(list(test_ids)) == pytest.approx(1_000, abs=100)
    assert (
        len(get_test_ids(accounts_df, SplitPlan(validation_size=0.1, test_size=0.3)))
        == 600
    )


def test_split_plan_rejects_empty_training_split():
    with pytest.raises(ValueError, match="leave rows"):
        SplitPlan(0.5, 0.5)


def test_folds_are_balanced_within_each_label(spark):
    sizes = (
        stratified_folds(accounts(spark, 101, 20), 3)
        .groupBy("label", "fold")
        .count()
        .collect()
    )
    assert sorted(row["count"] for row in sizes) == [6, 7, 7, 27, 27, 27]


def test_class_weights_balance_observed_labels(spark):
    assert [
        row.weight for row in with_balanced_weights(accounts(spark, 5, 1)).collect()
    ] == [2.5] + [0.625] * 4
    assert [
        row.weight for row in with_balanced_weights(accounts(spark, 2, 0)).collect()
    ] == [1, 1]


def test_exported_training_set_contains_features_partitioned_by_split(
    spark, tmp_path, awkward_folder
):
    (tmp_path / "split_name=stale").mkdir()
    exported_df = export_training_set(spark, awkward_folder, str(tmp_path))
    assert {path.name.removeprefix("split_name=") for path in tmp_path.glob("*=*")} == {
        "train",
        "validation",
        "test",
    }
    assert_same_rows(
        exported_df.drop("split_name", "in_refit"),
        run_sql("features_and_label", awkward_folder),
    )

    assignments_df = exported_df.select("account_id", "label", "split_name")
    assert_same_rows(
        assignments_df, preparation.stratified_split(spark, awkward_folder)
    )
    refit_df = preparation.refit_set(spark, awkward_folder)
    assert_same_rows(assignments_df.filter("in_refit"), refit_df.drop("weight"))
    assert [
        weight for _, weight in refit_df.groupBy("label").sum("weight").collect()
    ] == pytest.approx([36, 36])
