from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from keepsight.core.runtime import create_local_dataframe
from keepsight.modeling.fitting import get_design, fit_model
from keepsight.modeling.logistic import PenalisedLogisticRegression
from keepsight.modeling.preprocessing import Preprocessor, one_hot_encode_long

SCHEMA = "flag boolean, `a.number` double, tier string, seen timestamp_ntz, fixed double, empty bigint, blank string"
FITTING_ROWS = [
    (True, 1.0, "b", datetime(2024, 1, 1), 0.1, None, None),
    (False, float("nan"), "a", None, 0.1, None, None),
    (None, 3.0, None, None, 0.1, None, None),
]


@pytest.fixture(scope="module")
def rows(spark):
    return create_local_dataframe(spark, FITTING_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def fitted(rows):
    return Pipeline(stages=[Preprocessor(rows.columns)]).fit(rows)


def collect_feature_matrix(model, df):
    return np.array([row.features.toArray() for row in model.transform(df).collect()])


def test_infers_feature_roles_from_types_and_drops_all_null_columns(fitted):
    design = fitted.stages[0].design
    assert [column.feature for column in design.columns()] == [
        "a.number",
        "fixed",
        "tier_a",
        "tier_b",
        "flag",
    ]
    assert design.spans() == {
        "a.number": range(1),
        "fixed": range(1, 2),
        "tier": range(2, 4),
        "flag": range(4, 5),
    }


def test_median_is_interpolated_and_scaling_uses_population_stddev(fitted, rows):
    assert fitted.stages[0].design.numeric[0].median == 2
    z = 1.5**0.5
    np.testing.assert_allclose(
        collect_feature_matrix(fitted, rows),
        [[-z, 0, 0, 1, 1], [0, 0, 1, 0, 0], [z, 0, 1, 0, 0]],
    )


def test_saved_preprocessor_transforms_unseen_data(spark, tmp_path, fitted):
    fitted.save(str(tmp_path / "model"))
    unseen_df = create_local_dataframe(
        spark, [(True, None, "unseen", None, 2.1, 7, "new")], SCHEMA
    )
    np.testing.assert_allclose(
        collect_feature_matrix(PipelineModel.load(str(tmp_path / "model")), unseen_df),
        [[0, 2, 0, 0, 1]],
    )


def test_preprocessing_handles_absent_feature_types(rows):
    assert collect_feature_matrix(Preprocessor(["flag"]).fit(rows), rows).tolist() == [
        [1],
        [0],
        [0],
    ]
    assert collect_feature_matrix(Preprocessor(["fixed"]).fit(rows), rows).tolist() == [
        [0],
        [0],
        [0],
    ]
    assert one_hot_encode_long(rows, "fixed", rows, ["blank"]).count() == 0


def test_high_cardinality_encoding_keeps_all_categories_and_stays_sparse(spark):
    rows = spark.range(60_000).selectExpr(
        "id AS account_id",
        "int(id % 4 = 0) AS label",
        "id % 4 AS usage",
        "hex(id) AS tag",
    )
    model = fit_model(rows, PenalisedLogisticRegression(solver="l-bfgs"))
    row = model.transform(rows.filter("account_id = 255")).first()
    assert (row.features.size, len(row.features.indices)) == (60_001, 2)
    assert get_design(model).columns()[row.features.indices[1]].feature == "tag_FF"
    assert row.probability[1] < 0.01

    indicators = one_hot_encode_long(
        rows.filter("account_id = 255"), "account_id", rows, ["tag"]
    ).collect()
    assert len(indicators) == 60_000
    assert [record.level_index + 1 for record in indicators if record.indicator] == [
        row.features.indices[1]
    ]
