"""Tests for the reporting queries on small inputs, with hand-computed results for boundary cases."""

from datetime import date, datetime

import pytest

from keepsight.queries.catalog import all_queries
from keepsight.sources.schemas import RAW_TABLES, SCORE_LOG, SCORE_LOG_SCHEMA
from tests.support import append_parquet_file, collect_by_key

NAN = float("nan")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables given as lists of dicts. Omitted tables are empty."""

    def run_query(query_name, **rows):
        schemas = {spec.name: spec.raw_schema for spec in RAW_TABLES} | {
            SCORE_LOG: SCORE_LOG_SCHEMA
        }
        for table_name, schema in schemas.items():
            append_parquet_file(tmp_path, table_name, schema, rows.get(table_name, []))
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def table(columns, *rows, **shared):
    return [dict(zip(columns.split(), row, strict=True)) | shared for row in rows]


def scores(*rows, **shared):
    """Build score log rows from (account, score) pairs, with a shared timestamp and increasing IDs."""
    defaults = {
        "model_name": "usage_net",
        "split_name": "test",
        "scored_at": datetime(2024, 12, 9),
    }
    first_id = shared.pop("first_id", 0)
    return table(
        "score_id account_id score",
        *((first_id + i, *row) for i, row in enumerate(rows)),
        **defaults | shared,
    )


def collect_values_by_key(df, *keys):
    """Map each row's key to a tuple of its non-key values."""
    value_columns = [name for name in df.columns if name not in keys]
    return {
        key: tuple(row[name] for name in value_columns)
        for key, row in collect_by_key(df, *keys).items()
    }


def test_monthly_revenue_movement_at_subscription_date_boundaries(run):
    subscriptions = table(
        "account_id start_date end_date mrr_amount",
        ("A", "2023-01-01", "2023-03-01", 10.125),
        ("A", "2023-02-28 23:59:59", "2023-04-30", 5.0),
        ("B", "2022-12-31", "never", 1.0),
        ("B", "2022-12-31", "never", 1.0),
        ("B", "2023-01-05", None, NAN),
        ("B", "unknown", None, 7.0),
        ("stranger", "2023-01-05", None, 7.0),
    )
    result_df = run(
        "monthly_revenue_movement",
        accounts=table("account_id", "A", "B"),
        subscriptions=subscriptions,
    )
    months = [row[1:] for row in sorted(result_df.collect())]
    assert months[:4] == [
        (200, 1013, 0, 0, 0, 1213),
        (1213, 0, 500, 0, 0, 1713),
        (1713, 0, 0, -1013, 0, 700),
        (700, 0, 0, 0, -500, 200),
    ]
    assert months[4:] == [(200, 0, 0, 0, 0, 200)] * 20


def test_cohort_retention_drops_only_churned_accounts_with_churn_date(run):
    accounts = table(
        "account_id signup_date churn_flag",
        ("false alarm", "2024-10-31 23:59:59", "no"),
        ("left before signup", "2024-10-01", "yes"),
        ("left in december", "2024-10-15", "yes"),
        ("left too late", "2024-10-15", "yes"),
        ("undated", "2024-10-15", "yes"),
        ("no signup", None, "no"),
        ("next year", "2025-01-01", "no"),
    )
    churn_dates = ("2024-11-01", "2024-02-01", "2024-12-31 23:59:59", "2025-01-01")
    events = table(
        "account_id churn_date",
        *zip((row["account_id"] for row in accounts), churn_dates),
    )
    actual = sorted(
        run("signup_cohort_retention", accounts=accounts, churn_events=events).collect()
    )
    assert actual == [
        (date(2024, 10, 1), offset, 4, retained, retained / 4)
        for offset, retained in enumerate([3, 3, 2])
    ]


def test_revenue_at_risk_uses_latest_valid_score_and_open_subscriptions(run):
    flags = zip("ABCD", ["no", "no", "yes", "no"])
    accounts = [
        *table("account_id churn_flag", *flags, industry="Edu"),
        {"account_id": "E"},
    ]
    subscriptions = table(
        "account_id start_date end_date arr_amount",
        *[("A", "2024-01-01", "junk", 100.0)] * 2,
        ("A", "2024-01-01", "2030-01-01", 7.0),
        ("A", None, None, 7.0),
        ("B", "2024-01-01", None, NAN),
        *((key, "2024-01-01", None, 40.0) for key in "BCDE"),
    )
    log = scores(
        ("A", 0.9), ("A", 0.5), ("A", 1.5), ("B", 0.25), ("C", 1.0), ("E", 1.0)
    )
    log += scores(("B", 1.0), first_id=50, scored_at=datetime(2024, 12, 1))
    result_df = run(
        "revenue_at_risk", accounts=accounts, subscriptions=subscriptions, score_log=log
    )
    assert result_df.collect() == [("usage_net", "Edu", 2, 240, 110, 1, 200)]


def test_outreach_list_keeps_top_50_per_tier_and_breaks_ties_by_id(run):
    tied_ids = [f"P{i:02d}" for i in range(51)]
    other_accounts = [
        ("Z", "Pro", "no"),
        ("gone", "Pro", "yes"),
        ("other", "pro", "no"),
        ("no tier", None, "no"),
    ]
    accounts = table(
        "account_id plan_tier churn_flag",
        *((key, "Pro", "no") for key in tied_ids),
        *other_accounts,
    )
    log = scores(
        *((key, 0.5) for key in tied_ids),
        ("Z", 0.6),
        ("gone", 1.0),
        ("other", 0.0),
        ("no tier", 1.0),
    )
    log += scores(("P50", 1.0), first_id=99, model_name="pilot")
    accounts[0]["signup_date"] = "2024-01-01"
    actual = collect_values_by_key(
        run("outreach_list", accounts=accounts, score_log=log), "plan_tier", "risk_rank"
    )
    expected = {
        ("Pro", rank): key for rank, key in enumerate(["Z", *tied_ids[:49]], start=1)
    } | {("pro", 1): "other"}
    assert {tier_rank: row[0] for tier_rank, row in actual.items()} == expected
    assert actual["Pro", 2] == ("P00", 0.5, None, None, 0, 0, 0)


def test_gains_deciles_handle_small_samples_and_break_ties_by_lowest_score_id(run):
    accounts = table("account_id churn_flag", ("yes", "1"), ("no", "0"))
    log = scores(
        ("no", 0.5),
        ("yes", 0.5),
        ("yes", 1.0),
        ("no", 0.0),
        ("yes", NAN),
        ("stranger", 0.7),
    )
    log += scores(("no", 0.3), first_id=9, split_name="train")
    assert collect_values_by_key(
        run("score_gains_table", accounts=accounts, score_log=log),
        "split_name",
        "decile",
    ) == {
        ("test", 1): ("usage_net", 1, 1, 1.0, 1, 0.5, 2),
        ("test", 3): ("usage_net", 1, 0, 0.5, 0, 0.5, 0),
        ("test", 6): ("usage_net", 1, 1, 0.5, 1, 1, 2),
        ("test", 8): ("usage_net", 1, 0, 0.0, 0, 1, 0),
        ("train", 1): ("usage_net", 1, 0, 0.3, 0, None, None),
    }


def test_declining_adoption_includes_exactly_half_and_uses_half_open_periods(run):
    """The cutoff is 1 April, so the recent period starts on 2 March and the prior one on 1 February."""
    keys = ("half", "over half", "silent", "new")
    usage = table(
        "subscription_id usage_date usage_count feature_name",
        ("half", "2024-01-31 23:59:59", 99, "old"),
        ("half", "2024-02-01", 6, "a"),
        ("half", "2024-03-01 23:59:59", 4, "A"),
        ("half", "2024-03-02", 5, None),
        ("over half", "2024-02-10", 9, "a"),
        ("over half", "2024-03-31 23:59:59", 5, "a"),
        ("silent", "2024-02-10", 1, "a"),
        ("new", "2024-03-10", 0, "a"),
    )
    subscriptions = table(
        "account_id subscription_id", *zip(keys, keys), start_date="2024-01-01"
    )
    tables = {
        "accounts": table("account_id", *zip(keys)),
        "subscriptions": subscriptions,
        "feature_usage": usage,
    }
    actual = collect_values_by_key(
        run("falling_adoption_accounts", **tables), "account_id"
    )
    assert actual == {
        "half": (False, 10, 5, 0.5, 2, 0),
        "silent": (False, 1, 0, 0, 1, 0),
    }


def test_support_friction_returns_at_most_top_decile_without_splitting_ties(run):
    tier_sizes = {"ten": 10, "nine": 9, "tied": 19, None: 10}
    account_tiers = [
        (f"{tier} {i}", tier) for tier, size in tier_sizes.items() for i in range(size)
    ]
    accounts = table("account_id plan_tier", *account_tiers)
    ticket_accounts = zip(
        ["ten 0", "ten 0", "ten 1", "nine 0", "tied 0", "tied 1", "None 0"]
    )
    tickets = table(
        "account_id", *ticket_accounts, ticket_id="T", submitted_at="2024-01-01"
    )
    result_df = run(
        "support_friction_accounts", accounts=accounts, support_tickets=tickets
    )
    assert result_df.collect() == [("ten 0", "ten", False, 2, 0, 2.0, 0.9)]


def test_feature_adoption_excludes_usage_at_or_after_churn(run):
    usage = table(
        "subscription_id usage_date feature_name usage_count error_count",
        *[("gone", "2024-02-29 23:59:59", "export", 2, 1)] * 2,
        ("gone", "2024-03-01", "late", 9, 9),
        ("here", "2024-04-01", "export", 4, None),
        ("here", "2024-04-01", "", None, 3),
        ("here", "2024-04-01", None, 9, 9),
    )
    result_df = run(
        "feature_adoption_by_churn",
        accounts=table(
            "account_id churn_flag", ("gone", "yes"), ("here", "no"), ("idle", None)
        ),
        subscriptions=table(
            "account_id subscription_id",
            ["gone"] * 2,
            ["here"] * 2,
            start_date="2024-01-01",
        ),
        churn_events=table("account_id churn_date", ("gone", "2024-03-01")),
        feature_usage=usage,
    )
    assert collect_values_by_key(result_df, "feature_name") == {
        "export": (1, 1, 1, 0.5, 8, 2, 0.25),
        "": (0, 1, 0, 0.5, 0, 3, 3),
    }


def test_label_audit_reports_each_finding_at_its_boundary(run):
    keys = ("undated", "same day", "next day", "early", "still active")
    accounts = [
        *table("account_id", *zip(keys), churn_flag="1", signup_date="2024-03-01"),
        {"account_id": "stayed"},
    ]
    events = table(
        "account_id churn_date",
        ("stayed", "2024-03-01"),
        ("same day", "2024-03-01"),
        ("next day", "2024-03-01 23:59:59"),
        ("early", "2024-02-29 23:59:59"),
        ("still active", "2024-03-05"),
    )
    subscription_rows = [
        ("same day", "S", "2024-03-01 23:59:59"),
        ("next day", None, "2024-03-02"),
        ("still active", "T", None),
    ]
    usage = table(
        "subscription_id usage_date",
        ("S", "2024-02-29"),
        (None, "2024-09-01"),
        *[("T", "2024-03-05")] * 2,
    )
    subscriptions = table(
        "account_id subscription_id end_date", *subscription_rows, churn_flag="yes"
    )
    tables = {
        "accounts": accounts,
        "churn_events": events,
        "subscriptions": subscriptions,
        "feature_usage": usage,
    }
    assert collect_values_by_key(run("churn_label_audit", **tables), "account_id") == {
        "undated": ("flag_without_date", None),
        "stayed": ("date_without_flag", datetime(2024, 3, 1)),
        "next day": ("sources_disagree", datetime(2024, 3, 1, 23, 59, 59)),
        "early": ("churn_before_signup", datetime(2024, 2, 29, 23, 59, 59)),
        "still active": ("usage_after_churn", datetime(2024, 3, 5)),
    }


def test_null_churn_reason_is_grouped_with_unknown(run):
    events = table(
        "account_id churn_date churn_reason refund_amount",
        *[("gone", "2024-01-01", None, 2.5)] * 2,
        ("here", "2024-01-31 23:59:59", "unknown", NAN),
        ("here", "2024-01-15", "Unknown", None),
        ("gone", "2024-02-01", "", 1.0),
        ("gone", "2024-02-30", "", 9.0),
        ("stranger", "2024-02-01", "", 9.0),
    )
    accounts = table("account_id churn_flag", ("gone", "true"), ("here", "t"))
    result_df = run("churn_reasons_and_refunds", accounts=accounts, churn_events=events)
    assert collect_values_by_key(result_df, "month_start", "churn_reason") == {
        (date(2024, 1, 1), "unknown"): (3, 0.75, 2, 1, 5),
        (date(2024, 1, 1), "Unknown"): (1, 0.25, 1, 0, 0),
        (date(2024, 2, 1), ""): (1, 1, 1, 1, 1),
    }


def test_equal_values_share_a_band_and_nulls_get_a_separate_band(run):
    rows = zip("ABCDEF", [1, 1, 1, 5, 9, None], "100101")
    accounts = table("account_id seats churn_flag", *rows, signup_date="2024-01-01")
    actual = collect_values_by_key(
        run("churn_rate_by_feature_band", accounts=accounts), "feature", "band"
    )
    assert {
        band: row for (feature, band), row in actual.items() if feature == "seats"
    } == {
        0: (1, 1, 1, None, None),
        1: (3, 1, 1 / 3, 1, 1),
        7: (1, 1, 1, 5, 5),
        9: (1, 0, 0, 9, 9),
    }
    assert len(actual) == 4 + 9 and actual["ticket_count", 1] == (6, 3, 0.5, 0, 0)


def test_null_segment_marks_subtotal_and_churn_rate_ignores_null_flags(run):
    rows = [
        ("A", "Edu", "", "yes"),
        ("B", "Edu", None, "junk"),
        ("C", None, "NA", None),
    ]
    result_df = run(
        "churn_rate_by_segment_mix",
        accounts=table("account_id industry country churn_flag", *rows),
    )
    assert collect_values_by_key(
        result_df.drop("referral_source", "plan_tier"), "industry", "country"
    ) == {
        (None, None): (3, 1, 0.5),
        ("Edu", None): (2, 1, 0.5),
        (None, ""): (1, 1, 1),
        (None, "NA"): (1, 0, None),
        ("Edu", ""): (1, 1, 1),
    }


def test_segment_metrics_use_per_model_threshold(run):
    rows = [("A", "1", "Edu", "Pro"), ("B", "0", "Edu", None), ("C", "0", "", "Pro")]
    log = scores(("A", 0.3), ("B", 0.2), split_name="validation")
    log += scores(("A", 0.21), ("B", 0.21), ("C", 0.2), first_id=5) + scores(
        ("A", 1.0), first_id=9, model_name="pilot"
    )
    result_df = run(
        "metrics_by_segment",
        accounts=table("account_id churn_flag industry plan_tier", *rows),
        score_log=log,
    )
    assert collect_values_by_key(result_df, "segment_column", "segment_value") == {
        ("industry", "Edu"): (
            "usage_net",
            0.21,
            0,
            1,
            0,
            1,
            0.5,
            0.5,
            1,
            2 / 3,
            0.5,
            0.5,
        ),
        ("industry", ""): ("usage_net", 0.21, 1, 0, 0, 0, 1, 0, 0, 0, None, 0),
        ("plan_tier", "Pro"): ("usage_net", 0.21, 1, 0, 0, 1, 1, 1, 1, 1, 1, 1),
    }


def test_category_share_counts_null_names_only_in_denominator(run):
    rows = [
        ("S", "a"),
        ("S", "a"),
        ("S", ""),
        ("S", None),
        ("nameless", None),
        (None, "a"),
    ]
    result_df = run(
        "category_share", feature_usage=table("subscription_id feature_name", *rows)
    )
    assert sorted(result_df.collect()) == [("S", "", 1, 4, 0.25), ("S", "a", 2, 4, 0.5)]


def test_class_percentages_round_half_to_even_and_skip_null_flags(run):
    flags = [" YES ", None, "", "t", *["false"] * 13]
    result_df = run(
        "target_distribution",
        accounts=table("account_id churn_flag", *zip(map(str, range(17)), flags)),
    )
    assert sorted(result_df.collect()) == [
        (False, 15, 0.9375, 93.8),
        (True, 1, 0.0625, 6.2),
    ]


def test_spread_ranks_by_sample_stddev_and_breaks_ties_by_name(run):
    rows = [("A", 0, "2024-01-01"), ("B", 10, "2024-01-02"), ("C", 20, "2024-01-03")]
    actual = collect_by_key(
        run(
            "top_spread_features", accounts=table("account_id seats signup_date", *rows)
        ),
        "spread_rank",
    )
    assert actual[1] == ("seats", 3, 10, 10, 0, 5, 10, 15, 20, 1)
    assert (actual[2].feature, actual[2].std) == ("account_age_days", 1)
    constant = [actual[rank].feature for rank in range(3, 13) if actual[rank].std == 0]
    assert (
        len(actual) == len(constant) + 2
        and constant == sorted(constant)
        and constant[0] == "account_activity_score"
    )


def test_leakage_audit_detects_account_age_predicting_only_past_churn(run):
    rows = [
        ("left", "yes", 1),
        ("leaving", "yes", 9),
        ("staying", "no", 5),
        ("unknown seats", "no", None),
    ]
    events = table(
        "account_id churn_date",
        ("left", "2024-03-01"),
        ("leaving", "2024-08-01"),
        (None, "2024-12-31"),
    )
    accounts = table("account_id churn_flag seats", *rows, signup_date="2024-01-01")
    actual = collect_values_by_key(
        run("feature_leakage_audit", accounts=accounts, churn_events=events), "feature"
    )
    assert len(actual) == 48
    assert actual["account_age_days"] == (4, 0, 3, 0.5, 2)
    assert actual["seats"] == (3, 0.5, 2, 1, 0.5)
    assert actual["avg_mrr"] == (0, None, 0, None, None)
