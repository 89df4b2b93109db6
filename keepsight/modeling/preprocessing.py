"""A persistable Spark ML stage that converts input columns into a classifier's feature vector.

Spark's built-in stages approximate medians, scale by the sample standard deviation and need one pass
each. This stage computes exact medians and derives the post-imputation scaling from the same summary.

Each row is first encoded as `codes`, one number per input, and then assembled into a vector that is
sparse if that saves space. Neither representation's storage grows with the number of category levels.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, min_by, struct
from pyspark.sql.types import BooleanType, NumericType, StringType

from keepsight.core.ordering import with_positions
from keepsight.core.quantiles import ColumnSummary, summarize_columns
from keepsight.core.reshape import unpivot_segments
from keepsight.core.runtime import create_local_dataframe, materialize, run_in_parallel
from keepsight.core.skew import lookup_join
from keepsight.functions.names import named, quote_identifier

_ROLES = {NumericType: "numeric", StringType: "categorical", BooleanType: "boolean"}


def column_roles(df: DataFrame, inputs: Sequence[str]) -> dict[str, list[str]]:
    """Group the inputs into numeric, categorical and boolean roles. Other types, such as timestamps, are omitted."""
    types = {name: df.schema[name].dataType for name in inputs}
    return {
        role: [name for name in inputs if isinstance(types[name], dtype)]
        for dtype, role in _ROLES.items()
    }


@dataclass(frozen=True)
class NumericInput:
    """A numeric column that is imputed with the median and then standardized."""

    name: str
    median: float
    mean: float
    scale: float

    @classmethod
    def from_summary(cls, name: str, summary: ColumnSummary) -> "NumericInput":
        """Derive the mean and scale after median imputation from a column summary. A constant column gets scale 1."""
        (median,) = summary.quantiles
        if summary.minimum == summary.maximum:
            return cls(name, median, median, 1.0)
        observed_fraction = summary.count / (summary.count + summary.missing)
        shift = median - summary.mean
        variance = observed_fraction * (
            summary.population_variance + (1 - observed_fraction) * shift**2
        )
        return cls(
            name,
            median,
            summary.mean + (1 - observed_fraction) * shift,
            math.sqrt(variance) or 1.0,
        )

    def _imputed_sql(self) -> str:
        return f"coalesce(nanvl(double({quote_identifier(self.name)}), null), double('{self.median!r}'))"

    def imputed(self) -> Column:
        """Return the column as a double, with nulls and NaNs replaced by the median."""
        return expr(self._imputed_sql())

    def scaled(self) -> Column:
        """Return the z-score of the imputed value, using the population standard deviation."""
        return expr(
            f"({self._imputed_sql()} - double('{self.mean!r}')) / double('{self.scale!r}')"
        )


@dataclass(frozen=True)
class CategoricalInput:
    """A string column that is imputed with the mode and then one-hot encoded."""

    name: str
    mode: str
    levels: list[str]

    def imputed(self) -> Column:
        """Return the column with nulls replaced by the mode."""
        return coalesce(named(self.name), lit(self.mode))

    def with_level_index(self, df: DataFrame, index_col: str) -> DataFrame:
        """Add the index in `levels` of each row's imputed value. Unseen values get index `len(levels)`."""
        level_col = f"{index_col}_level"
        levels_df = create_local_dataframe(
            df.sparkSession,
            enumerate(self.levels),
            f"{index_col} int, {level_col} string",
        )
        joined_df = df.join(levels_df, self.imputed() == col(level_col), "left")
        return joined_df.drop(level_col).withColumn(
            index_col, coalesce(index_col, lit(len(self.levels)))
        )


class DesignColumn(NamedTuple):
    """One element of the feature vector, with its fitted imputation and scaling parameters."""

    feature: str
    source_column: str
    column_role: str
    fill_number: float | None = None
    fill_text: str | None = None
    mean: float | None = None
    scale: float | None = None


@dataclass(frozen=True)
class Design:
    """Fitted preprocessing parameters. Numeric and categorical inputs with no training values are excluded."""

    numeric: list[NumericInput]
    categorical: list[CategoricalInput]
    boolean: list[str]

    def columns(self) -> list[DesignColumn]:
        """Return the feature vector's elements in order: numeric inputs, category levels, then boolean inputs."""
        return [
            *(
                DesignColumn(c.name, c.name, "numeric", c.median, None, c.mean, c.scale)
                for c in self.numeric
            ),
            *(
                DesignColumn(
                    f"{c.name}_{level}", c.name, "categorical", fill_text=c.mode
                )
                for c in self.categorical
                for level in c.levels
            ),
            *(DesignColumn(name, name, "boolean") for name in self.boolean),
        ]

    def spans(self) -> dict[str, range]:
        """Map each input to its range of feature vector indexes."""
        spans: dict[str, range] = {}
        for index, column in enumerate(self.columns()):
            start = (
                spans[column.source_column].start
                if column.source_column in spans
                else index
            )
            spans[column.source_column] = range(start, index + 1)
        return spans

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a null-free `codes` array in `spans` order: scaled numeric values, level indexes, then boolean flags."""
        index_cols = [f"_level_index_{i}" for i in range(len(self.categorical))]
        for column, index_col in zip(self.categorical, index_cols, strict=True):
            df = column.with_level_index(df, index_col)
        flags = (named(name).eqNullSafe(True).cast("double") for name in self.boolean)
        codes = array(
            *(column.scaled() for column in self.numeric), *index_cols, *flags
        )
        return df.withColumn("codes", codes.cast("array<double>")).drop(*index_cols)

    def vectorize(self, encoded_df: DataFrame) -> DataFrame:
        """Assemble the `features` vector from `codes`, one-hot encoding the level indexes."""
        numeric_count = len(self.numeric)
        flag_count = len(self.boolean)
        vector_size = len(self.columns())
        index_cols = {
            f"_index_{i}": (
                col("codes")[i],
                {"type": "nominal", "num_vals": len(column.levels) + 1},
            )
            for i, column in enumerate(self.categorical, start=numeric_count)
        }
        vector_cols = {
            "_numbers": (
                array_to_vector(F.slice("codes", 1, numeric_count)),
                {"num_attrs": numeric_count},
            ),
            "_flags": (
                array_to_vector(
                    F.slice("codes", numeric_count + len(index_cols) + 1, flag_count)
                ),
                {"num_attrs": flag_count},
            ),
        }
        # Declare all sizes in the column metadata so that Spark's stages don't scan the data to infer them.
        annotated_cols = (
            value.alias(name, metadata={"ml_attr": attrs})
            for name, (value, attrs) in (index_cols | vector_cols).items()
        )
        df = encoded_df.drop("features").select("*", *annotated_cols)
        one_hot_cols = [f"{name}_hot" for name in index_cols]
        if index_cols:
            df = (
                OneHotEncoder(
                    inputCols=list(index_cols), outputCols=one_hot_cols, dropLast=True
                )
                .fit(df)
                .transform(df)
            )
        df = VectorAssembler(
            inputCols=["_numbers", *one_hot_cols, "_flags"], outputCol="features"
        ).transform(df)
        return df.drop(*index_cols, *one_hot_cols, *vector_cols).withMetadata(
            "features", {"ml_attr": {"num_attrs": vector_size}}
        )

    def to_json(self) -> str:
        """Serialize the design to JSON that `from_json` restores exactly."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Design":
        """Deserialize a design written by `to_json`."""
        payload = json.loads(text)
        return cls(
            [NumericInput(**column) for column in payload["numeric"]],
            [CategoricalInput(**column) for column in payload["categorical"]],
            payload["boolean"],
        )


def fit_numeric(df: DataFrame, columns: Sequence[str]) -> list[NumericInput]:
    """Compute each column's exact median and post-imputation mean and scale, skipping columns with no values."""
    summaries = summarize_columns(df, columns, [0.5])
    return [
        NumericInput.from_summary(name, summary)
        for name, summary in summaries.items()
        if summary.count
    ]


def _level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        unpivot_segments(df, columns, [])
        .groupBy("segment_column", "segment_value")
        .count()
    )


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Compute each column's mode, skipping all-null columns. Ties go to the smallest level.

    Only the modes are collected to the driver, so columns may have any cardinality.
    """
    mode = min_by("segment_value", struct(-col("count"), "segment_value"))
    return dict(
        _level_counts(df, columns).groupBy("segment_column").agg(mode).collect()
    )


def fit_categorical(df: DataFrame, columns: Sequence[str]) -> list[CategoricalInput]:
    """Compute each column's sorted levels and the same mode as `fit_modes`, skipping all-null columns.

    The levels are collected to the driver, where the model holds a coefficient or importance per level anyway.
    """
    if not columns:
        return []
    counts: dict[str, dict[str, int]] = {name: {} for name in columns}
    for name, level, count in sorted(
        zip(*_level_counts(df, columns).toArrow().to_pydict().values(), strict=True)
    ):
        counts[name][level] = count
    non_empty = {name: levels for name, levels in counts.items() if levels}
    return [
        CategoricalInput(name, max(levels, key=levels.get), list(levels))
        for name, levels in non_empty.items()
    ]


def one_hot_encode_long(
    df: DataFrame, key: str, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """One-hot encode in long format: one row per key and training level, with its source column and level index.

    The levels are never collected to the driver, so columns may have any cardinality.
    """
    counts_df = _level_counts(train_df, columns)
    levels_df = with_positions(
        counts_df, ["segment_column"], ["segment_value"]
    ).withColumnRenamed("segment_value", "level")
    imputed_cols = {
        name: coalesce(named(name), lit(mode))
        for name, mode in fit_modes(train_df, columns).items()
    }
    unpivoted_df = unpivot_segments(df.withColumns(imputed_cols), columns, [key])
    return lookup_join(
        unpivoted_df, materialize(levels_df), "segment_column"
    ).selectExpr(
        key,
        "segment_column || '_' || level AS feature",
        "segment_column AS source_column",
        "int(position) AS level_index",
        "int(segment_value = level) AS indicator",
    )


def fit_design(df: DataFrame, inputs: Sequence[str]) -> Design:
    """Fit the preprocessing parameters for the input columns, inferring each column's role from its type."""
    roles = column_roles(df, inputs)
    numeric, categorical = run_in_parallel(
        df.sparkSession,
        lambda: fit_numeric(df, roles["numeric"]),
        lambda: fit_categorical(df, roles["categorical"]),
    )
    return Design(numeric, categorical, roles["boolean"])


class PreprocessorModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that adds the `features` vector using a fitted design."""

    designJson = Param(
        Params._dummy(),
        "designJson",
        "what was learned, as JSON",
        TypeConverters.toString,
    )

    def __init__(self, design: Design | None = None) -> None:
        super().__init__()
        if design is not None:
            self._set(designJson=design.to_json())

    @property
    def design(self) -> Design:
        """The fitted preprocessing parameters, deserialized from `designJson`."""
        return Design.from_json(self.getOrDefault(self.designJson))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        design = self.design
        return design.vectorize(design.encode(dataset)).drop("codes")


class Preprocessor(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that fits a design to the input columns. Use it as the first stage of a Spark ML `Pipeline`."""

    def __init__(self, inputs: Sequence[str] = ()) -> None:
        super().__init__()
        self._set(inputCols=list(inputs))

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        return PreprocessorModel(fit_design(dataset, self.getInputCols()))
