"""Schema definitions for the five raw tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import DataFrame

from keepsight.functions.coercion import (
    coerce_columns,
    to_flag,
    to_integer,
    to_real,
    to_time,
)


class ColumnKind(Enum):
    """A column's logical type, which determines how its raw values are parsed."""

    KEY = auto()
    TEXT = auto()
    TIME = auto()
    FLAG = auto()
    INTEGER = auto()
    REAL = auto()


_PARSERS = {
    ColumnKind.TIME: to_time,
    ColumnKind.FLAG: to_flag,
    ColumnKind.INTEGER: to_integer,
    ColumnKind.REAL: to_real,
}
_RAW_TYPES = {ColumnKind.INTEGER: "bigint", ColumnKind.REAL: "double"}


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, the ID column used to match corrections, and the tables its foreign keys reference."""

    name: str
    columns: Mapping[str, ColumnKind]
    id_column: str | None = None
    links: Mapping[str, str] = field(default_factory=dict)

    def columns_of(self, kind: ColumnKind) -> list[str]:
        """Return the names of the columns of the given kind, in schema order."""
        return [
            name for name, column_kind in self.columns.items() if column_kind is kind
        ]

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw table, in which timestamps and booleans are still strings."""
        return ", ".join(
            f"{name} {_RAW_TYPES.get(kind, 'string')}"
            for name, kind in self.columns.items()
        )

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse timestamp, boolean and numeric columns. Key, text and extra columns are left unchanged."""
        parsers = {
            name: _PARSERS[kind]
            for name, kind in self.columns.items()
            if kind in _PARSERS
        }
        return coerce_columns(df, parsers)

    def require_columns(self, df: DataFrame) -> None:
        """Raise a ValueError listing any declared columns that are missing from `df`."""
        missing_columns = [name for name in self.columns if name not in df.columns]
        if missing_columns:
            raise ValueError(
                f"Table {self.name} lacks the declared columns: {', '.join(missing_columns)}"
            )


ACCOUNTS = TableSpec(
    "accounts",
    {
        "account_id": ColumnKind.KEY,
        "account_name": ColumnKind.TEXT,
        "industry": ColumnKind.TEXT,
        "country": ColumnKind.TEXT,
        "signup_date": ColumnKind.TIME,
        "referral_source": ColumnKind.TEXT,
        "plan_tier": ColumnKind.TEXT,
        "seats": ColumnKind.INTEGER,
        "is_trial": ColumnKind.FLAG,
        "churn_flag": ColumnKind.FLAG,
    },
    id_column="account_id",
)

SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    {
        "subscription_id": ColumnKind.KEY,
        "account_id": ColumnKind.KEY,
        "start_date": ColumnKind.TIME,
        "end_date": ColumnKind.TIME,
        "plan_tier": ColumnKind.TEXT,
        "seats": ColumnKind.INTEGER,
        "mrr_amount": ColumnKind.REAL,
        "arr_amount": ColumnKind.REAL,
        "is_trial": ColumnKind.FLAG,
        "upgrade_flag": ColumnKind.FLAG,
        "downgrade_flag": ColumnKind.FLAG,
        "churn_flag": ColumnKind.FLAG,
        "billing_frequency": ColumnKind.TEXT,
        "auto_renew_flag": ColumnKind.FLAG,
    },
    id_column="subscription_id",
    links={"account_id": "accounts"},
)

FEATURE_USAGE = TableSpec(
    "feature_usage",
    {
        "usage_id": ColumnKind.KEY,
        "subscription_id": ColumnKind.KEY,
        "usage_date": ColumnKind.TIME,
        "feature_name": ColumnKind.TEXT,
        "usage_count": ColumnKind.INTEGER,
        "usage_duration_secs": ColumnKind.INTEGER,
        "error_count": ColumnKind.INTEGER,
        "is_beta_feature": ColumnKind.FLAG,
    },
    id_column="usage_id",
    links={"subscription_id": "subscriptions"},
)

SUPPORT_TICKETS = TableSpec(
    "support_tickets",
    {
        "ticket_id": ColumnKind.KEY,
        "account_id": ColumnKind.KEY,
        "submitted_at": ColumnKind.TIME,
        "closed_at": ColumnKind.TIME,
        "resolution_time_hours": ColumnKind.REAL,
        "priority": ColumnKind.TEXT,
        "first_response_time_minutes": ColumnKind.REAL,
        "satisfaction_score": ColumnKind.REAL,
        "escalation_flag": ColumnKind.FLAG,
    },
    id_column="ticket_id",
    links={"account_id": "accounts"},
)

CHURN_EVENTS = TableSpec(
    "churn_events",
    {
        "account_id": ColumnKind.KEY,
        "churn_date": ColumnKind.TIME,
        "churn_reason": ColumnKind.TEXT,
        "refund_amount": ColumnKind.REAL,
        "feedback_text": ColumnKind.TEXT,
    },
    links={"account_id": "accounts"},
)

RAW_TABLES = (ACCOUNTS, SUBSCRIPTIONS, FEATURE_USAGE, SUPPORT_TICKETS, CHURN_EVENTS)

# Churn probabilities logged by any number of models.
SCORE_LOG = "score_log"
SCORE_LOG_SCHEMA = (
    "score_id bigint, model_name string, split_name string, account_id string, "
    "score double, scored_at timestamp_ntz"
)

# A drop folder archived as a table, one row per file.
ARCHIVE = "export_files"
ARCHIVE_SCHEMA = "file_path string, delivered_at timestamp_ntz, file_text string"
