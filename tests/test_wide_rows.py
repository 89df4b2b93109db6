"""Tests that wide-row codegen limits keep methods JIT-compilable and leave results and session config unchanged."""

import re
from contextlib import ExitStack

import pytest

from keepsight.core import runtime
from keepsight.modeling import fitting, training
from keepsight.modeling.logistic import PenalisedLogisticRegression
from keepsight.plans import feature_tables
from tests.support import written_plans

JIT_HUGE_METHOD_LIMIT = 8000
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
FIELD_LIMIT = "spark.sql.codegen.maxFields"


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = [f"nullif(hash(id, {i}) % 50, 0) AS number_{i}" for i in range(45)]
    split_expr = "array('train', 'validation', 'test')[int(id % 3)] AS split_name"
    df = spark.range(300, numPartitions=1)
    return runtime.materialize(
        df.selectExpr(
            "id AS account_id", "int(id % 2) AS label", split_expr, *feature_exprs
        )
    )


def test_feature_encoding_methods_stay_within_jit_size_limit(
    rows, configure, monkeypatch, capsys
):
    def wrap_with_explain(persist_fn):
        return lambda df: df.explain("codegen") or persist_fn(df)

    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(fitting, "checkpoint", wrap_with_explain(runtime.checkpoint))
    monkeypatch.setattr(training, "materialize", wrap_with_explain(runtime.materialize))
    training.train_and_evaluate(rows, {"Linear": PenalisedLogisticRegression()})
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_HUGE_METHOD_LIMIT


def test_widest_feature_projection_skips_whole_stage_codegen(
    spark, tmp_path, awkward_folder, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    with written_plans() as build_plans:
        feature_tables.build_feature_table(spark, awkward_folder, str(tmp_path))
    with written_plans() as staging_plans:
        feature_tables.staged_features(spark, awkward_folder)
    assert build_plans[-1].startswith("Project") and staging_plans[-1].startswith(
        "Project"
    )


def test_codegen_limits_preserve_vectors_and_partitioning(rows, monkeypatch):
    def collect_with_partition_ids():
        return (
            fitting.FittingSet.of(rows)
            .vectors.selectExpr("spark_partition_id()", "*")
            .collect()
        )

    tuned_vectors = collect_with_partition_ids()
    monkeypatch.setattr(runtime, "_FUSION_LIMITS", {})
    assert tuned_vectors == collect_with_partition_ids()


def test_config_is_restored_only_after_last_context_exits_even_on_error(
    spark, configure
):
    configure({FIELD_LIMIT: "30"})
    original_conf = spark.conf.getAll
    first_context = ExitStack()
    first_context.enter_context(runtime.tuned_for_wide_rows(spark))
    with pytest.raises(ValueError, match="stopped"), runtime.tuned_for_wide_rows(spark):
        first_context.close()
        assert (spark.conf.get(METHOD_LIMIT), spark.conf.get(FIELD_LIMIT)) == (
            "8000",
            "30",
        )
        raise ValueError("stopped")
    assert spark.conf.getAll == original_conf
