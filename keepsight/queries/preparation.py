"""Queries that prepare the feature table for training: labels, splits, class weights and preprocessing.

The preprocessing queries fit on the training period (accounts that signed up before
`periods.FITTING_END`) and transform all accounts.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from keepsight.core.runtime import create_local_dataframe, new_scratch_path
from keepsight.modeling import preprocessing, splitting
from keepsight.modeling.fitting import get_input_columns
from keepsight.modeling.preprocessing import NumericInput, Preprocessor
from keepsight.modeling.splitting import KEY
from keepsight.operators.features import account_features
from keepsight.operators.segments import ACCOUNT_CATEGORIES
from keepsight.plans import feature_tables
from keepsight.queries import periods
from keepsight.sources.schemas import ACCOUNTS
from keepsight.sources.tables import read_tables, read_typed


def _account_labels(spark: SparkSession, data_folder: str) -> DataFrame:
    return splitting.to_labelled(read_typed(spark, data_folder, ACCOUNTS)).select(
        KEY, "label"
    )


def features_and_label(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each account's binary label and features, excluding its name and columns that duplicate the label."""
    return splitting.to_labelled(account_features(read_tables(spark, data_folder)))


def stratified_split(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign accounts to an exact 60/20/20 train/validation/test split, stratified by label."""
    return splitting.stratified_split(_account_labels(spark, data_folder))


def split_overview(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the size and churn rate of the train, validation and test splits."""
    return splitting.split_overview(stratified_split(spark, data_folder))


def refit_set(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the train and validation accounts with the class weights used for the final refit."""
    return splitting.with_balanced_weights(
        stratified_split(spark, data_folder).filter(splitting.in_refit())
    )


def training_set_export(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the labelled features partitioned by split and read them back."""
    return feature_tables.export_training_set(
        spark, data_folder, new_scratch_path(spark, "training-set")
    )


def balanced_weights(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return per-account weights that balance the churned and retained classes."""
    return splitting.with_balanced_weights(_account_labels(spark, data_folder))


def _select_transformed(
    rows: DataFrame, columns: Sequence[str], values: Mapping[str, Column], dtype: str
) -> DataFrame:
    """Select the key and the transformed columns, using null for columns dropped by preprocessing."""
    typed_null = lit(None).cast(dtype)
    return rows.select(
        KEY, *(values.get(name, typed_null).alias(name) for name in columns)
    )


def _fit_numeric_inputs(
    spark: SparkSession, data_folder: str
) -> tuple[DataFrame, list[str], list[NumericInput]]:
    accounts = feature_tables.accounts_by_period(
        spark, data_folder, periods.FITTING_END
    )
    columns = preprocessing.column_roles(accounts, get_input_columns(accounts))[
        "numeric"
    ]
    return (
        accounts,
        columns,
        preprocessing.fit_numeric(accounts.filter("is_fitting"), columns),
    )


def median_impute(spark: SparkSession, data_folder: str) -> DataFrame:
    """Impute nulls in the numeric features with the exact median from the training period."""
    accounts, columns, fitted_inputs = _fit_numeric_inputs(spark, data_folder)
    return _select_transformed(
        accounts,
        columns,
        {column.name: column.imputed() for column in fitted_inputs},
        "double",
    )


def standard_scale(spark: SparkSession, data_folder: str) -> DataFrame:
    """Standardize the imputed numeric features using statistics from the training period."""
    accounts, columns, fitted_inputs = _fit_numeric_inputs(spark, data_folder)
    return _select_transformed(
        accounts,
        columns,
        {column.name: column.scaled() for column in fitted_inputs},
        "double",
    )


def _accounts_by_period(spark: SparkSession, data_folder: str) -> DataFrame:
    return splitting.with_fitting_period(
        read_typed(spark, data_folder, ACCOUNTS), periods.FITTING_END
    )


def mode_impute(spark: SparkSession, data_folder: str) -> DataFrame:
    """Impute nulls in the categorical account columns with the mode from the training period."""
    accounts = _accounts_by_period(spark, data_folder)
    modes = preprocessing.fit_modes(accounts.filter("is_fitting"), ACCOUNT_CATEGORIES)
    imputed = {name: coalesce(name, lit(mode)) for name, mode in modes.items()}
    return _select_transformed(accounts, ACCOUNT_CATEGORIES, imputed, "string")


def one_hot_encode(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return a binary indicator for each account and each category level seen in the training period."""
    accounts = _accounts_by_period(spark, data_folder)
    return preprocessing.one_hot_encode_long(
        accounts, KEY, accounts.filter("is_fitting"), ACCOUNT_CATEGORIES
    )


def design_columns(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the index, role, fill value and scaling parameters of each design matrix column."""
    accounts = feature_tables.accounts_by_period(
        spark, data_folder, periods.FITTING_END
    )
    design = preprocessing.fit_design(
        accounts.filter("is_fitting"), get_input_columns(accounts)
    )
    return create_local_dataframe(
        spark,
        [(index, *column) for index, column in enumerate(design.columns())],
        "feature_index int, feature string, source_column string, column_role string, "
        "fill_number double, fill_text string, mean double, scale double",
    )


def design_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each account's feature vector of scaled numeric values, one-hot indicators and flags."""
    accounts = feature_tables.accounts_by_period(
        spark, data_folder, periods.FITTING_END
    )
    vectors = (
        Preprocessor(get_input_columns(accounts))
        .fit(accounts.filter("is_fitting"))
        .transform(accounts)
    )
    return vectors.select(
        KEY, "label", "is_fitting", vector_to_array(col("features")).alias("features")
    )
