from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from keepsight.core.runtime import create_local_dataframe
from keepsight.operators import features, history, snapshots
from keepsight.sources.tables import Tables
from tests.support import assert_same_rows, collect_by_key, tables


@pytest.fixture
def cutoffs(spark):
    """Return the exclusive cutoff for account A's snapshot on 2024-05-20."""
    return create_local_dataframe(
        spark, [("A", datetime(2024, 5, 21))], "account_id string, cutoff timestamp_ntz"
    )


def test_snapshot_is_day_before_earliest_churn_signal(spark):
    source_tables = tables(
        spark,
        accounts=[
            {
                "account_id": "notice first",
                "signup_date": "2024-01-01",
                "churn_flag": "yes",
            },
            {
                "account_id": "plan only",
                "signup_date": "2024-01-10",
                "churn_flag": "yes",
            },
            {"account_id": "false alarm", "signup_date": "2024-02-01"},
            {"account_id": "undated", "signup_date": "junk", "churn_flag": "yes"},
            {"account_id": "latest", "signup_date": "2024-04-30 18:00:00"},
        ],
        subscriptions=[
            {"account_id": "notice first", "end_date": "2024-03-10", "churn_flag": "1"},
            {"account_id": "plan only", "end_date": "2024-04-01", "churn_flag": "1"},
            {"account_id": "plan only", "end_date": "2024-02-01", "churn_flag": "0"},
        ],
        churn_events=[
            {"account_id": key, "churn_date": "2024-03-05"}
            for key in ("notice first", "false alarm", None)
        ],
    )
    actual = collect_by_key(snapshots.account_snapshots(source_tables), "account_id")
    assert {
        key: (row.snapshot_date, row.account_age_days) for key, row in actual.items()
    } == {
        "notice first": (datetime(2024, 3, 4), 63),
        "plan only": (datetime(2024, 3, 31), 81),
        "false alarm": (datetime(2024, 4, 30), 89),
        "undated": (datetime(2024, 4, 30), None),
        "latest": (datetime(2024, 4, 30), 0),
    }


def test_observation_end_skips_missing_columns_and_requires_valid_timestamp(spark):
    source_tables = tables(
        spark,
        accounts=[{"signup_date": "never"}],
        churn_events=[{"churn_date": "2024-03-05 09:00:00"}],
    )
    assert snapshots.observation_end(source_tables) == date(2024, 3, 5)
    undated_tables = source_tables._replace(
        churn_events=source_tables.churn_events.drop("churn_date")
    )
    with pytest.raises(ValueError, match="valid time"):
        snapshots.observation_end(undated_tables)
    with pytest.raises(PySparkException, match="valid time"):
        snapshots.observation_end_frame(undated_tables).collect()


def test_subscriptions_include_snapshot_day_and_exclude_next_day(spark, cutoffs):
    start_dates = ["2024-05-01", "2024-05-20 23:59:59", "2024-05-21", None]
    rows = [
        {"subscription_id": str(n), "account_id": "A", "start_date": start}
        for n, start in enumerate(start_dates)
    ]
    snapshot_df = snapshots.subscriptions_at_snapshot(
        tables(spark, subscriptions=rows).subscriptions, cutoffs
    )
    assert set(collect_by_key(snapshot_df, "subscription_id")) == {"0", "1"}


def test_support_features_count_open_tickets_but_exclude_their_outcomes(spark, cutoffs):
    columns = "submitted_at closed_at resolution_time_hours priority satisfaction_score escalation_flag".split()
    tickets = [
        dict(zip(columns, values), account_id="A", ticket_id="T")
        for values in (
            ("2024-05-19", "2024-05-19 03:00:00", 3.0, "urgent", 4.0, "yes"),
            ("2024-05-18", "2024-05-22", 96.0, None, 1.0, "no"),
            ("2024-05-21", "2024-05-21", 1.0, "high", 5.0, "yes"),
        )
    ]
    snapshot_df = snapshots.tickets_at_snapshot(
        tables(spark, support_tickets=tickets).support_tickets, cutoffs
    )
    (row,) = features.support_features(snapshot_df).collect()
    assert (
        row.ticket_count,
        row.urgent_ticket_rate,
        row.high_priority_ticket_rate,
    ) == (2, 0.5, 0)
    assert (
        row.avg_resolution_hours,
        row.avg_satisfaction_score,
        row.escalation_rate,
    ) == (3, 4, 1)


def test_usage_counts_once_per_subscription_row_unless_past_cutoff_or_orphaned(
    spark, cutoffs
):
    columns = (
        "subscription_id",
        "usage_date",
        "feature_name",
        "usage_count",
        "is_beta_feature",
    )
    usage = [
        ("twice", "2024-05-19", "chart", 10, "yes"),
        ("once", "2024-05-19", "chart", 4, "no"),
        ("once", "2024-05-21", "export", 99, "no"),
        ("unknown", "2024-05-19", "inbox", 50, "yes"),
    ]
    source_tables = tables(
        spark,
        subscriptions=[
            {"subscription_id": key, "account_id": "A", "start_date": "2024-01-01"}
            for key in ("twice", "twice", "once")
        ],
        feature_usage=[dict(zip(columns, values), usage_id="U") for values in usage],
    )
    owners_df = snapshots.owners_at_snapshot(source_tables.subscriptions, cutoffs)
    (row,) = features.usage_features(
        snapshots.usage_at_snapshot(source_tables.feature_usage, owners_df)
    ).collect()
    assert (row.usage_event_count, row.total_usage_count, row.avg_usage_count) == (
        3,
        24,
        8,
    )
    assert (row.unique_features_used, row.has_usage) == (1, True)
    assert (row.beta_feature_rate, row.total_error_count, row.avg_error_count) == (
        2 / 3,
        0,
        None,
    )


SAMPLE_ROWS_BY_TABLE = {
    "accounts": [
        {"account_id": "1", "signup_date": "2024-01-01"},
        {"account_id": "2", "signup_date": "2024-01-10"},
        {"account_id": "3"},
        {"account_id": "4", "signup_date": "2024-01-01 12:00:00", "churn_flag": "true"},
    ],
    "subscriptions": [
        {
            "subscription_id": "10",
            "account_id": "1",
            "start_date": "2024-01-01",
            "arr_amount": 1200.0,
        },
        {"subscription_id": "40", "account_id": "4", "start_date": "2024-01-01"},
    ],
    "feature_usage": [
        {
            "usage_id": "1",
            "subscription_id": "10",
            "usage_date": "2024-01-20",
            "usage_count": 20,
            "error_count": 2,
        },
        {
            "usage_id": "2",
            "subscription_id": "40",
            "usage_date": "2024-01-04 00:30:00",
            "usage_count": 1,
        },
    ],
    "support_tickets": [
        {
            "ticket_id": "1",
            "account_id": "1",
            "submitted_at": "2024-01-15",
            "closed_at": "2024-01-16",
        }
    ],
    "churn_events": [{"account_id": "4", "churn_date": "2024-01-04 01:00:00"}],
}


@pytest.fixture(scope="module")
def small_features(spark):
    return collect_by_key(
        features.account_features(tables(spark, **SAMPLE_ROWS_BY_TABLE)), "account_id"
    )


def test_active_account_has_expected_ratios(small_features):
    row = small_features["1"]
    assert len(row) == 55
    assert (
        row.error_rate,
        row.tickets_per_usage,
        row.usage_per_day,
        row.tickets_per_month,
    ) == (0.1, 0.05, 20 / 19, 1)


def test_inactive_account_has_zero_counts_and_null_means(small_features):
    row = small_features["2"]
    assert (
        row.account_age_days,
        row.subscription_count,
        row.ticket_count,
        row.escalation_rate,
    ) == (10, 0, 0, 0)
    assert (row.has_usage, row.has_escalation) == (False, False)
    assert (row.total_arr, row.avg_usage_count, row.arr_per_subscription) == (
        None,
        None,
        None,
    )


def test_null_account_age_propagates_only_to_age_based_ratios(small_features):
    null_columns = {
        name for name, value in small_features["3"].asDict().items() if value is None
    }
    assert {name for name in null_columns if small_features["2"][name] is not None} == {
        "account_age_days",
        "tickets_per_month",
        "usage_per_day",
        "account_activity_score",
        "errors_per_day",
        "duration_per_month",
    }


def test_activity_at_or_after_churn_does_not_leak_into_features(spark, small_features):
    post_churn_rows = {
        "feature_usage": [
            {
                "usage_id": "3",
                "subscription_id": "40",
                "usage_date": "2024-01-04 01:00:00",
            }
        ],
        "support_tickets": [
            {"ticket_id": "2", "account_id": "4", "submitted_at": "2024-06-01"}
        ],
    }
    source_tables = tables(
        spark,
        **{
            name: rows + post_churn_rows.get(name, [])
            for name, rows in SAMPLE_ROWS_BY_TABLE.items()
        }
    )
    row = collect_by_key(features.account_features(source_tables), "account_id")["4"]
    assert row == small_features["4"]
    assert (row.account_age_days, row.usage_event_count, row.total_arr) == (1, 1, 0)


@pytest.mark.usefixtures("as_if_large")
def test_features_support_integer_keys_and_extra_account_columns(spark, small_features):
    def cast_id_columns(df, dtype):
        return df.withColumns(
            {name: col(name).cast(dtype) for name in df.columns if name.endswith("_id")}
        )

    source_tables = Tables(
        *map(
            cast_id_columns,
            tables(spark, **SAMPLE_ROWS_BY_TABLE),
            ["bigint", "int", "bigint", "int", "int"],
        )
    )
    source_tables = source_tables._replace(
        accounts=source_tables.accounts.withColumn("sales.region", lit("north"))
    )
    for key, row in collect_by_key(
        features.account_features(source_tables), "account_id"
    ).items():
        assert row.asDict() == small_features[str(key)].asDict() | {
            "account_id": key,
            "sales.region": "north",
        }


def test_monthly_features_match_fixed_cutoff_features(spark):
    source_tables = tables(spark, **SAMPLE_ROWS_BY_TABLE)
    monthly_df = history.monthly_features(
        source_tables, date(2024, 3, 1), date(2024, 3, 1)
    ).drop("cutoff_date")
    assert_same_rows(
        monthly_df,
        history.features_at_fixed_cutoff(source_tables, date(2024, 3, 1)).select(
            monthly_df.columns
        ),
    )
    with pytest.raises(ValueError, match="first days"):
        history.monthly_features(source_tables, date(2024, 3, 2), date(2024, 4, 1))
