"""Labels, exact stratified splits and class weights."""

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, shiftright, xxhash64

from keepsight.functions.arithmetic import percent
from keepsight.functions.times import timestamp_ntz_literal

SEED = 42
KEY = "account_id"
SPLIT_NAMES = ("train", "validation", "test")

# Feature table columns that identify the account or leak its label. Never used as model inputs.
LEAKAGE_COLUMNS = ("churn_flag", "account_name", "signup_date", "snapshot_date")

# Rows are ranked within 4,096 equal-width hash buckets.
_BUCKET_SHIFT = 64 - 12

CutRanks = Mapping[int, list[int]]


def to_labelled(features: DataFrame) -> DataFrame:
    """Select the key, a 0/1 `label` derived from `churn_flag`, and all non-leakage columns."""
    model_inputs = features.drop(KEY, *LEAKAGE_COLUMNS)
    return features.select(
        KEY, col("churn_flag").cast("int").alias("label"), model_inputs["*"]
    )


def _round_half_down(numerator: int, denominator: int) -> int:
    return math.ceil(Fraction(numerator, denominator or 1) - Fraction(1, 2))


@dataclass(frozen=True)
class SplitPlan:
    """Validation and test fractions, and the seed used to assign accounts to splits."""

    validation_size: float = 0.2
    test_size: float = 0.2
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(self.validation_size, self.test_size) <= 0
            or self.validation_size + self.test_size >= 1
        ):
            raise ValueError(
                "The validation and test sizes must be positive and leave rows to train on."
            )

    def cut_ranks(self, label_counts: Mapping[int, int]) -> CutRanks:
        """Return the ranks at which the validation and test splits start for each label.

        The holdout size is rounded up first, then the test size within it. Each gets the number of
        churned accounts that best matches the class balance of the set it is sampled from.
        """
        test_fraction = Fraction(str(self.test_size))
        holdout_fraction = Fraction(str(self.validation_size)) + test_fraction
        n_retained = label_counts.get(0, 0)
        n_churned = label_counts.get(1, 0)
        n_holdout = math.ceil(holdout_fraction * (n_retained + n_churned))
        n_test = math.ceil(n_holdout * test_fraction / holdout_fraction)
        n_churned_holdout = _round_half_down(
            n_holdout * n_churned, n_retained + n_churned
        )
        n_churned_test = _round_half_down(n_test * n_churned_holdout, n_holdout)
        return {
            0: [
                n_retained - (n_holdout - n_churned_holdout),
                n_retained - (n_test - n_churned_test),
            ],
            1: [n_churned - n_churned_holdout, n_churned - n_churned_test],
        }


def _split_index(
    df: DataFrame, salt: str, get_cut_ranks: Callable[[Mapping[int, int]], CutRanks]
) -> Column:
    """Return the number of split boundaries at or before each row, ordering by key hash within each label.

    Row counts per hash bucket locate the bucket containing each boundary, and only those buckets are
    sorted. The result compares each row with the collected boundary rows, so applying it needs no shuffle.
    """
    key = col(KEY).cast("string")
    key_hash = xxhash64(lit(salt), key)
    hashed = df.select(
        "label",
        shiftright(key_hash, _BUCKET_SHIFT).alias("bucket"),
        key_hash.alias("lot"),
        key.alias(KEY),
    )

    bucket_sizes: dict[int, dict[int, int]] = {}
    for label, bucket, count in sorted(
        hashed.groupBy("label", "bucket").count().collect()
    ):
        bucket_sizes.setdefault(label, {})[bucket] = count
    boundaries = []
    for label, ranks in get_cut_ranks(
        {label: sum(counts.values()) for label, counts in bucket_sizes.items()}
    ).items():
        buckets = list(bucket_sizes.get(label, {}))
        offsets = list(accumulate(bucket_sizes.get(label, {}).values(), initial=0))
        for rank in ranks:
            if rank < offsets[-1]:
                index = bisect_right(offsets, rank) - 1
                boundaries.append((label, buckets[index], rank - offsets[index] + 1))

    bucket_window = Window.partitionBy("label", "bucket").orderBy("lot", KEY)
    candidates = (
        hashed.filter(col("bucket").isin([bucket for _, bucket, _ in boundaries]))
        .withColumn("place", F.row_number().over(bucket_window))
        .filter(col("place").isin([row_number for _, _, row_number in boundaries]))
    )
    rows_by_position = {
        (row.label, row.bucket, row.place): row for row in candidates.collect()
    }
    split_index = lit(0)
    for row in (rows_by_position[boundary] for boundary in boundaries):
        is_at_or_after = (key_hash > row.lot) | (
            (key_hash == row.lot) & (key >= row[KEY])
        )
        split_index += ((col("label") == row.label) & is_at_or_after).cast("int")
    return split_index


def stratified_split(df: DataFrame, plan: SplitPlan = SplitPlan()) -> DataFrame:
    """Add a `split_name` to labelled accounts, with exact sizes and the same class balance in each split.

    The assignment depends only on the keys, the labels and the seed, not on row order or partitioning.
    """
    split_names = array(*map(lit, SPLIT_NAMES))
    return df.withColumn(
        "split_name",
        split_names[_split_index(df, f"split:{plan.seed}", plan.cut_ranks)],
    )


def stratified_folds(df: DataFrame, fold_count: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based `fold` to labelled accounts. Per-label counts differ by at most 1 across folds."""

    def get_cut_ranks(label_counts: Mapping[int, int]) -> CutRanks:
        folds = range(1, fold_count)
        return {
            label: [count * fold // fold_count for fold in folds]
            for label, count in label_counts.items()
        }

    return df.withColumn("fold", _split_index(df, f"fold:{seed}", get_cut_ranks))


def split_overview(df: DataFrame) -> DataFrame:
    """Return the size and churn rate of each split."""
    return df.groupBy("split_name").agg(
        F.count("*").alias("row_count"),
        F.sum("label").alias("churned_count"),
        avg("label").alias("churn_rate"),
        percent(F.sum("label"), F.count("*")).alias("churn_rate_pct"),
    )


def with_fitting_period(accounts: DataFrame, signed_up_before: date) -> DataFrame:
    """Add `is_fitting` to typed accounts for a temporal split: train on earlier signups, apply to later ones."""
    is_before_cutoff = col("signup_date") < timestamp_ntz_literal(signed_up_before)
    return accounts.withColumn("is_fitting", coalesce(is_before_cutoff, lit(False)))


def in_refit() -> Column:
    """Return a predicate for the rows used in the final refit, which excludes only the test split."""
    return col("split_name") != "test"


def label_counts(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label present."""
    return dict(df.groupBy("label").count().collect())


def with_balanced_weights(
    df: DataFrame, counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Add a balanced class `weight`: each label has the same total, and all weights sum to the row count."""
    counts = label_counts(df) if counts is None else counts
    row_count = sum(counts.values())
    weights = [
        row_count / (len(counts) * counts[label]) if label in counts else 0.0
        for label in (0, 1)
    ]
    return df.withColumn("weight", lit(weights)[col("label")])
