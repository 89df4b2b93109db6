"""Data quality checks for the raw tables, cutoff and label. Failures are reported without stopping the job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from keepsight.core.reshape import unpivot_segments, union_by_name
from keepsight.core.runtime import materialize
from keepsight.core.skew import lookup_join
from keepsight.functions.arithmetic import sum_or_zero
from keepsight.functions.coercion import (
    FALSE_VALUES,
    TRUE_VALUES,
    is_spelled,
    parse_timestamp,
    to_time,
)
from keepsight.operators import snapshots
from keepsight.sources.schemas import ColumnKind, TableSpec
from keepsight.sources.tables import Tables

OUTCOMES = ("unlinked", "no_time", "kept", "after_cutoff")

Failures = dict[tuple[str, str], Column]


def _aggregate_checks(
    table_name: str, df: DataFrame, row_count: Column, failures: Failures
) -> DataFrame:
    """Evaluate the failure counts in a single pass and return one row per column and check."""
    checks = [
        struct(
            lit(column).alias("column_name"),
            lit(check).alias("check_name"),
            failure_count.alias("failed_rows"),
        )
        for (column, check), failure_count in failures.items()
    ]
    aggregated = df.agg(row_count.alias("checked_rows"), array(*checks).alias("checks"))
    return aggregated.select(
        lit(table_name).alias("table_name"), "checked_rows", inline("checks")
    )


def _value_checks(spec: TableSpec, df: DataFrame) -> DataFrame:
    dtypes = dict(df.dtypes)
    predicates = {
        (name, "null_key"): isnull(name) for name in spec.columns_of(ColumnKind.KEY)
    }
    for name in spec.columns_of(ColumnKind.TIME):
        predicates[name, "bad_time"] = (
            isnotnull(name) & to_time(col(name), dtypes[name]).isNull()
        )
    for name in spec.columns_of(ColumnKind.FLAG):
        predicates[name, "bad_flag"] = ~is_spelled(
            col(name), TRUE_VALUES + FALSE_VALUES
        )
    return _aggregate_checks(
        spec.name,
        df,
        count("*"),
        {check: count_if(is_invalid) for check, is_invalid in predicates.items()},
    )


def _duplicate_key_check(spec: TableSpec, df: DataFrame) -> DataFrame:
    key = spec.id_column
    duplicate_count = sum_or_zero(when(isnotnull(key), col("count") - 1))
    return _aggregate_checks(
        spec.name,
        df.groupBy(key).count(),
        sum_or_zero("count"),
        {(key, "repeated_key"): duplicate_count},
    )


def _foreign_key_check(
    spec: TableSpec, df: DataFrame, key: str, parent_df: DataFrame
) -> DataFrame:
    """Count orphaned rows. Uses a union and aggregation so duplicate keys on either side can't cause skew."""
    all_keys = union_by_name(
        [
            df.select(key, lit(1).alias("uses")),
            parent_df.select(key, lit(True).alias("known")),
        ]
    )
    by_key = all_keys.groupBy(key).agg(
        F.sum("uses").alias("uses"), F.max("known").alias("known")
    )
    orphan_count = sum_or_zero(when(isnotnull(key) & isnull("known"), col("uses")))
    return _aggregate_checks(
        spec.name, by_key, sum_or_zero("uses"), {(key, "unknown_key"): orphan_count}
    )


def times_by_format(
    raw_tables: Tables,
    formats: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each non-null time value with its parsed timestamp and the 1-based index of the first matching format.

    Shows how many values a list of formats would recover. `columns` defaults to the declared time columns,
    and columns missing from a table are skipped. If `formats` is empty, strict parsing counts as format 1.
    """

    def unpivot_time_columns(spec: TableSpec, df: DataFrame) -> DataFrame | None:
        requested = spec.columns_of(ColumnKind.TIME) if columns is None else columns
        present = [name for name in requested if name in df.columns]
        with_source = df.withColumns(
            {"table_name": lit(spec.name), "row_id": df[0].cast("string")}
        )
        return (
            unpivot_segments(with_source, present, ["table_name", "row_id"])
            if present
            else None
        )

    unpivoted = [
        df
        for df in (unpivot_time_columns(*table) for table in raw_tables.with_specs())
        if df is not None
    ]
    if not unpivoted:
        raise ValueError("No table has any of the time columns asked for.")
    text = col("segment_value")
    parsed_times = [parse_timestamp(text, time_format) for time_format in formats] or [
        to_time(text)
    ]
    format_matches = (
        when(time.isNotNull(), index)
        for index, time in enumerate(parsed_times, start=1)
    )
    return union_by_name(unpivoted).select(
        "table_name",
        col("segment_column").alias("column_name"),
        "row_id",
        text.alias("time_text"),
        coalesce(*format_matches).alias("format_no"),
        coalesce(*parsed_times).alias("parsed_time"),
    )


def validate_tables(raw_tables: Tables) -> DataFrame:
    """Count null, duplicate and orphaned keys, invalid timestamps and invalid flags in the raw tables.

    Raises a ValueError only if a declared column is missing.
    """
    reports = []
    for spec, df in raw_tables.with_specs():
        spec.require_columns(df)
        reports.append(_value_checks(spec, df))
        if spec.id_column:
            reports.append(_duplicate_key_check(spec, df))
        for key, parent_table in spec.links.items():
            reports.append(
                _foreign_key_check(spec, df, key, getattr(raw_tables, parent_table))
            )
    return union_by_name(reports).selectExpr(
        "table_name",
        "column_name",
        "check_name",
        "checked_rows",
        "failed_rows",
        "failed_rows = 0 AS passed",
    )


def _count_outcomes(
    table_name: str, df: DataFrame, has_parent: Column, time_column: str
) -> DataFrame:
    outcome = (
        when(~has_parent, 0)
        .when(isnull(time_column), 1)
        .when(snapshots.before_cutoff(time_column), 2)
        .otherwise(3)
    )
    counts = [
        count_if(col("outcome") == index).alias(name)
        for index, name in enumerate(OUTCOMES)
    ]
    aggregated = df.select(outcome.alias("outcome")).agg(
        lit(table_name).alias("table_name"), *counts
    )
    return aggregated.unpivot("table_name", list(OUTCOMES), "outcome", "row_count")


def cutoff_exclusion_audit(tables: Tables) -> DataFrame:
    """Count each subscription, usage and ticket row once, either as kept for the features or by exclusion reason."""
    cutoffs = materialize(snapshots.activity_cutoffs(tables))
    has_account = isnotnull("cutoff")
    subscriptions = lookup_join(tables.subscriptions, cutoffs, "account_id", how="left")
    tickets = lookup_join(tables.support_tickets, cutoffs, "account_id", how="left")
    # A usage row is kept if it qualifies under any row of its subscription, so use the latest cutoff.
    latest_cutoff = F.max(when(snapshots.before_cutoff("start_date"), col("cutoff")))
    usage_cutoffs = subscriptions.filter(has_account).groupBy("subscription_id")
    usage_cutoffs = usage_cutoffs.agg(
        latest_cutoff.alias("cutoff"), lit(True).alias("linked")
    )
    usage = lookup_join(
        tables.feature_usage, usage_cutoffs, "subscription_id", how="left"
    )
    return union_by_name(
        [
            _count_outcomes("subscriptions", subscriptions, has_account, "start_date"),
            _count_outcomes("feature_usage", usage, isnotnull("linked"), "usage_date"),
            _count_outcomes("support_tickets", tickets, has_account, "submitted_at"),
        ]
    )


def churn_label_audit(
    accounts: DataFrame,
    subscriptions: DataFrame,
    churn_events: DataFrame,
    feature_usage: DataFrame,
) -> DataFrame:
    """Find churn labels that conflict with cancellations or usage. Returns one row per account and finding."""
    last_usage = feature_usage.groupBy("subscription_id").agg(
        F.max("usage_date").alias("last_use")
    )
    subscriptions_with_usage = lookup_join(subscriptions, last_usage, "subscription_id")
    account_last_usage = subscriptions_with_usage.groupBy("account_id").agg(
        F.max("last_use").alias("last_use")
    )

    is_churned = col("churn_flag")
    churn_date = col("churn_date")
    dates_differ = col("event_churn_date").cast("date") != col(
        "subscription_churn_date"
    ).cast("date")
    checks = {
        "flag_without_date": is_churned & churn_date.isNull(),
        "date_without_flag": ~is_churned & churn_date.isNotNull(),
        "sources_disagree": is_churned & dates_differ,
        "churn_before_signup": is_churned & (churn_date < col("signup_date")),
        "usage_after_churn": is_churned & (col("last_use") >= churn_date),
    }
    finding = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        snapshots.churn_dates(accounts, subscriptions, churn_events)
        .join(account_last_usage, "account_id", "left")
        .select("account_id", finding.alias("finding"), "churn_date")
        .filter("finding IS NOT NULL")
    )
