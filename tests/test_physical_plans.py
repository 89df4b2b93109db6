"""Test the physical plan properties that operators need to scale to very large tables."""

import re
from datetime import date

import pytest

from keepsight.evaluation.cases import get_labeled_scores
from keepsight.operators import features, history
from keepsight.plans import ingest
from keepsight.queries.catalog import all_queries
from keepsight.sources.deliveries import DropFolder
from keepsight.sources.schemas import FEATURE_USAGE
from keepsight.sources.tables import read_table, read_tables, table_path
from tests.support import plan_of, write_files, written_plans


@pytest.fixture
def business(spark, sample_folder, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )
    return read_tables(spark, sample_folder)


@pytest.mark.usefixtures("as_if_large")
def test_features_avoid_broadcasts_python_udfs_and_single_partition(business):
    assert not re.search(
        "Broadcast|Cartesian|Python|SinglePartition",
        plan_of(features.account_features(business)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_salting_preserves_column_pruning(business):
    plan = plan_of(
        features.account_features(business).select("account_id", "total_error_count")
    )
    assert "_salt" in plan
    assert (
        "ReadSchema: struct<subscription_id:string,usage_date:string,error_count:bigint>"
        in plan
    )
    assert "support_tickets.parquet" not in plan


def test_monthly_features_scan_usage_once(business):
    plan = plan_of(
        history.monthly_features(business, date(2023, 2, 1), date(2025, 1, 1))
    )
    assert plan.count("feature_usage.parquet") == 1


def test_score_range_filter_is_pushed_down(spark, sample_folder, business):
    plan = plan_of(
        get_labeled_scores(
            read_table(spark, sample_folder, "score_log"), business.accounts
        )
    )
    assert "GreaterThanOrEqual(score,0.0), LessThanOrEqual(score,1.0)" in plan


def test_record_parsing_avoids_shuffle_and_prunes_partitions_by_table(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"feature_usage.csv": "usage_id\nU\n", "accounts.csv": "account_id\nA\n"},
    )
    plan = plan_of(DropFolder(spark, folder).table_records().rows(FEATURE_USAGE))
    assert not re.search("partitioning|Python|Arrow", plan)
    assert re.search(r"PartitionFilters: \[[^]]*= feature_usage", plan)


def test_load_exports_reads_and_splits_each_archived_file_once(
    spark, tmp_path, sample_folder, business
):
    with written_plans() as plans:
        ingest.load_exports(
            spark, table_path(sample_folder, "export_files"), str(tmp_path)
        )
    assert (
        "".join(plans).count("file_text:string")
        == "".join(plans).count("regexp_replace(file_text")
        == 1
    )


def test_export_preview_avoids_shuffle_and_sort(spark, sample_folder):
    plan = plan_of(all_queries()["export_preview"](spark, sample_folder))
    assert not re.search("Exchange|Sort|Window", plan)
    assert plan.count("regexp_replace(file_text") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "roc_auc",
        "threshold_sweep",
        "score_gains_table",
        "monthly_revenue_movement",
        "stratified_split",
    ],
)
def test_order_dependent_queries_avoid_single_partition(spark, sample_folder, name):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition",
        plan_of(all_queries()[name](spark, sample_folder)),
    )
