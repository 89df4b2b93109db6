"""Incrementally refresh a feature table with new, late-arriving and corrected rows, matching a full rebuild."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from keepsight.core.reshape import union_by_name
from keepsight.core.runtime import parallel_map, materialize, run_in_parallel
from keepsight.core.skew import filter_by_sparse_keys, filter_by_key
from keepsight.operators import merging, snapshots
from keepsight.operators.features import derived_ratios, build_features_as_of
from keepsight.plans.ingest import merge_target
from keepsight.sources.deliveries import Deliveries, TableRecords, open_deliveries
from keepsight.sources.keyed_table import KeyedTable
from keepsight.sources.ledger import Ledger
from keepsight.sources.schemas import FEATURE_USAGE, RAW_TABLES, TableSpec
from keepsight.sources.tables import Tables, read_tables


class FeatureStore:
    """A folder holding the five input tables, their feature table, and a ledger of applied files.

    A refresh scans each input twice: once for the rows to replace, and once for the history of the
    affected accounts. For a small delivery, the join keys are broadcast. A large delivery uses a Bloom
    filter instead, which costs one extra scan but limits the shuffle to rows that may be replaced.
    Two small state tables avoid any further scans: daily row counts, which determine the observation
    end date, and account lifetimes, which are used to update the age of unaffected accounts.

    A refresh writes the same version to every table. It records its files in the ledger first and
    writes the features last, so an interrupted refresh can resume and skip completed steps.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._inputs = {
            spec.name: merge_target(spark, f"{folder}/inputs/{spec.name}", spec)
            for spec in RAW_TABLES
        }
        self._days = KeyedTable(spark, f"{folder}/rows_per_day")
        self._lifetimes = KeyedTable(spark, f"{folder}/lifetimes", ["account_id"])
        self._first_accounts = KeyedTable(spark, f"{folder}/first_accounts")
        self._features = KeyedTable(spark, f"{folder}/account_features", ["account_id"])
        self._ledger = Ledger(spark, f"{folder}/applied_files")

    def features(self) -> DataFrame:
        """Return the current feature table, with `is_new` set for accounts added after the initial load."""
        initial_accounts = self._first_accounts.read().withColumn("is_new", lit(False))
        return (
            self._features.read()
            .join(initial_accounts, "account_id", "left")
            .fillna({"is_new": True})
        )

    def is_initialized(self) -> bool:
        """Return whether the initial feature table has been written."""
        return self._features.version() >= 0

    def initialize(self, tables: Tables) -> None:
        """Store the typed tables and their feature table as version 0."""

        def write_input(spec: TableSpec) -> None:
            self._inputs[spec.name].upsert(
                merging.as_merge_target(getattr(tables, spec.name)), version=0
            )

        parallel_map(self._spark, write_input, RAW_TABLES)
        inputs = self._tables(0)
        last_day, lifetimes, _ = run_in_parallel(
            self._spark,
            lambda: self._count_days(
                union_by_name(
                    _signed_changes(*table, 1) for table in inputs.with_specs()
                ),
                0,
            ),
            lambda: self._store_lifetimes(inputs, 0),
            lambda: self._first_accounts.upsert(
                inputs.accounts.select("account_id"), version=0
            ),
        )
        self._features.upsert(
            build_features_as_of(inputs, lifetimes, snapshots.final_cutoff(last_day)),
            version=0,
        )

    def refresh(self, deliveries: Deliveries) -> None:
        """Resume any interrupted refresh, then apply the files that aren't in the ledger yet."""
        for version, batch in self._ledger.batches(
            deliveries, self._features.version()
        ):
            self._apply(batch.table_records(), version)

    def _tables(self, version: int) -> Tables:
        def read_input(table: KeyedTable) -> DataFrame:
            return table.read(version).drop(*merging.MERGE_COLUMNS)

        return Tables(*parallel_map(self._spark, read_input, self._inputs.values()))

    def _apply(self, records: TableRecords, version: int) -> None:
        deltas = union_by_name(
            parallel_map(
                self._spark,
                lambda spec: self._merge(spec, records, version),
                RAW_TABLES,
            )
        )
        previous_last_day, last_day, affected_tables = run_in_parallel(
            self._spark,
            lambda: self._last_day(version - 1),
            lambda: self._count_days(deltas, version),
            lambda: _affected_account_history(self._tables(version), deltas),
        )
        cutoff = snapshots.final_cutoff(last_day)
        changes = build_features_as_of(
            affected_tables, self._store_lifetimes(affected_tables, version), cutoff
        )
        if last_day != previous_last_day:
            # Unaffected active accounts keep their aggregates; only their age and derived ratios need recomputing.
            active_accounts = self._lifetimes.read(version - 1).filter(
                "left_at IS NULL AND signup_date IS NOT NULL"
            )
            unaffected_accounts = filter_by_key(
                active_accounts, "account_id", affected_tables.accounts, how="anti"
            )
            updates = self._features.read(version - 1).join(
                unaffected_accounts, "account_id"
            )
            updates = updates.withColumn(
                "account_age_days", snapshots.age_before(cutoff)
            ).withColumns(derived_ratios())
            changes = changes.unionByName(updates.drop("signup_date", "left_at"))
        self._features.upsert(changes, version)

    def _merge(self, spec: TableSpec, records: TableRecords, version: int) -> DataFrame:
        """Merge one table's records and return the `_signed_changes` for the upserted and replaced rows."""
        table = self._inputs[spec.name]
        changes, replaced_df = merging.plan_merge(
            table.read(version - 1), records.rows(spec), spec.id_column
        )
        deltas = union_by_name(
            [_signed_changes(spec, changes, 1), _signed_changes(spec, replaced_df, -1)]
        )
        return run_in_parallel(
            self._spark,
            lambda: materialize(deltas),
            lambda: table.upsert(changes, version),
        )[0]

    def _count_days(self, deltas: DataFrame, version: int) -> date:
        """Apply the deltas to the daily row counts and return the latest observed date."""
        self._days.upsert(
            deltas.groupBy("day").agg(F.sum("rows").alias("rows")), version
        )
        return self._last_day(version)

    def _last_day(self, version: int) -> date:
        daily_counts = (
            self._days.read(version).groupBy("day").agg(F.sum("rows").alias("rows"))
        )
        return snapshots.get_latest_day(daily_counts.filter(col("rows") > 0))

    def _store_lifetimes(self, tables: Tables, version: int) -> DataFrame:
        lifetimes = materialize(snapshots.lifetimes(tables))
        self._lifetimes.upsert(
            lifetimes.select("account_id", "signup_date", "left_at"), version
        )
        return lifetimes


def _signed_changes(spec: TableSpec, df: DataFrame, sign: int) -> DataFrame:
    """Return each row's join key, its latest `day`, and a `rows` delta of 1 if added or -1 if removed."""
    join_key = "subscription_id" if spec is FEATURE_USAGE else "account_id"
    return df.select(
        join_key,
        snapshots.latest_time(spec, df).cast("date").alias("day"),
        lit(sign).alias("rows"),
    )


def _affected_account_history(tables: Tables, deltas: DataFrame) -> Tables:
    """Return the full history of accounts that had a row added or removed in any table."""
    affected_subscriptions = filter_by_sparse_keys(
        tables.subscriptions, "subscription_id", deltas
    )
    account_ids = materialize(
        affected_subscriptions.select("account_id")
        .union(deltas.select("account_id"))
        .distinct()
    )
    return snapshots.filter_to_accounts(
        tables, materialize(filter_by_key(tables.accounts, "account_id", account_ids))
    )


def refresh_feature_table(
    spark: SparkSession,
    data_folder: str,
    source: str,
    store_folder: str,
    file_prefix: str = "",
) -> DataFrame:
    """Apply new deliveries to a feature store, initializing it from the data folder on the first run."""
    store = FeatureStore(spark, store_folder)
    if not store.is_initialized():
        store.initialize(read_tables(spark, data_folder))
    store.refresh(open_deliveries(spark, source, file_prefix))
    return store.features()
