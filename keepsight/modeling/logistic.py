"""L2-penalised logistic regression that converges in few passes over the data.

Account features are strongly correlated, so Spark's built-in `LogisticRegression` needs many hundreds
of passes. Newton's method needs about ten steps. Each is one pass that sums the loss and its derivatives
or, for high-dimensional vectors, a weighted ridge regression solved by Spark ML (IRLS). With either
solver, the final gradient is checked for convergence before a model is returned.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasSolver
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    expr,
    first,
    lit,
    transform,
    unwrap_udt,
    zip_with,
)

from keepsight.core.runtime import parallel_map
from keepsight.functions.names import array_literal

MAX_ITERATIONS = 1000

# Gradient tolerances for the mean loss: solvers target the first, and a fit that exceeds the second is rejected.
_TARGET_GRADIENT = 1e-7
MAX_GRADIENT = 1e-4

_STEP_LENGTHS = (1, 1 / 2, 1 / 8, 1 / 64)
_MIN_IMPROVEMENT = 1e-11
_MIN_CURVATURE = 1e-9
_RIDGE_TOLERANCE = 1e-8
_ROWS_PER_TASK = 40_000
# With up to this many design columns, each task's Hessian takes at most about half a megabyte.
_MAX_DENSE_WIDTH = 256


@dataclass(frozen=True)
class LinearFit:
    """Fitted coefficients (one per design column) and intercept, with the penalised loss and iteration count."""

    coefficients: list[float]
    intercept: float
    objective: float
    iterations: int

    def log_odds(self, features: Column) -> Column:
        """Compute the log-odds of churn for a feature vector, reading only the stored entries if it is sparse."""
        vector = unwrap_udt(features)
        coefficients = array_literal(self.coefficients, "array<double>")
        active_coefficients = coalesce(
            transform(vector["indices"], lambda index: coefficients[index]),
            coefficients,
        )
        products = zip_with(
            vector["values"],
            active_coefficients,
            lambda value, coefficient: value * coefficient,
        )
        return aggregate(products, lit(self.intercept), lambda acc, x: acc + x)

    def churn_probability(self, features: Column) -> Column:
        """Compute the churn probability for a feature vector."""
        return 1 / (1 + exp(-self.log_odds(features)))


class LinearChurnModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted logistic regression model that adds a `probability` column computed from `features`."""

    fitJson = Param(
        Params._dummy(),
        "fitJson",
        "the fitted values, as JSON",
        TypeConverters.toString,
    )

    def __init__(self, fitted: LinearFit | None = None):
        super().__init__()
        if fitted is not None:
            self._set(fitJson=json.dumps(asdict(fitted)))

    @property
    def fitted(self) -> LinearFit:
        """The fitted parameters, deserialized from `fitJson`."""
        return LinearFit(**json.loads(self.getOrDefault(self.fitJson)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn(
            "probability", self.fitted.churn_probability(col("features"))
        )
        return scored_df.withColumn(
            "probability", array_to_vector(expr("array(1 - probability, probability)"))
        )


class PenalisedLogisticRegression(
    Estimator, HasMaxIter, HasSolver, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that minimises `c` times the total weighted log loss, plus half the sum of squared coefficients.

    Sample weights come from `weight`, and the intercept is not penalised. A smaller `c` means stronger
    regularization. Fitting raises ValueError if it does not converge. Both solvers reach the same optimum.
    Use 'l-bfgs' if categorical inputs have thousands of levels, as 'newton' is much slower on wide vectors.
    """

    c = Param(
        Params._dummy(),
        "c",
        "the weight of the loss against the penalty",
        TypeConverters.toFloat,
    )

    def __init__(
        self,
        c: float = 1.0,
        max_iterations: int = MAX_ITERATIONS,
        solver: str = "newton",
    ):
        super().__init__()
        self._set(c=c, maxIter=max_iterations, solver=solver)

    def _fit(self, dataset: DataFrame) -> LinearChurnModel:
        (model,) = fit_regularization_path(
            dataset, [self.getOrDefault(self.c)], self.getMaxIter(), self.getSolver()
        )
        return model


def fit_regularization_path(
    vectors: DataFrame,
    c_values: Sequence[float],
    max_iterations: int = MAX_ITERATIONS,
    solver: str = "newton",
) -> list[LinearChurnModel]:
    """Fit one `PenalisedLogisticRegression` model per value of `c`, in parallel."""
    ((total_weight, first_vector),) = vectors.agg(
        F.sum("weight"), first("features")
    ).collect()
    coalesced_df = vectors.coalesce(math.ceil(total_weight / _ROWS_PER_TASK))

    def solve(c: float) -> LinearChurnModel:
        state, iterations = _SOLVERS[solver](
            _Problem(coalesced_df, first_vector.size, c, c * total_weight),
            max_iterations,
        )
        if state.gradient > MAX_GRADIENT * c * total_weight:
            raise ValueError(
                f"The fit has not converged in {iterations} iterations: its gradient is {state.gradient:.1e}."
            )
        return LinearChurnModel(replace(state.fit, iterations=iterations))

    return parallel_map(vectors.sparkSession, solve, c_values)


class _Problem(NamedTuple):
    vectors: DataFrame
    width: int
    c: float
    loss_weight: float


class _SolverState(NamedTuple):
    """One solver iterate: the intercept and coefficients as `terms`, and the gradient's max norm as `gradient`.

    `newton_target` returns the terms that minimise the quadratic approximation of the objective.
    """

    terms: np.ndarray
    fit: LinearFit
    gradient: float
    newton_target: Callable[[], np.ndarray]


def _loss_derivatives(
    vectors: DataFrame, terms: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total weighted log loss, and its gradient and Hessian with respect to `terms`."""
    term_count = len(terms)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + term_count + term_count**2)
        for batch in batches:
            values = (
                batch["values"].flatten().to_numpy().reshape(len(batch), term_count - 1)
            )
            design_matrix = np.column_stack([np.ones(len(batch)), values])
            sign = batch["sign"].to_numpy()
            weight = batch["weight"].to_numpy()
            neg_margin = sign * (design_matrix @ terms)
            loss = np.logaddexp(0, neg_margin)
            residual = sign * weight * np.exp(neg_margin - loss)
            weighted_matrix = (
                design_matrix
                * np.sqrt(
                    weight * np.maximum(np.exp(neg_margin - 2 * loss), _MIN_CURVATURE)
                )[:, None]
            )
            sums += np.concatenate(
                [
                    [weight @ loss],
                    residual @ design_matrix,
                    (weighted_matrix.T @ weighted_matrix).ravel(),
                ]
            )
        yield pa.record_batch({"sums": [sums]})

    rows = vectors.select(
        vector_to_array(col("features")).alias("values"),
        (1 - 2 * col("label")).alias("sign"),
        "weight",
    )
    partial_sums_df = rows.mapInArrow(aggregate_partition, "sums array<double>")
    totals = (
        partial_sums_df.agg(Summarizer.sum(array_to_vector(col("sums"))))
        .first()[0]
        .toArray()
    )
    return (
        float(totals[0]),
        totals[1 : 1 + term_count],
        totals[1 + term_count :].reshape(term_count, term_count),
    )


def _evaluate_objective_narrow(problem: _Problem, terms: np.ndarray) -> _SolverState:
    """Compute the objective, its gradient and the dense Hessian for the next Newton step in one pass."""
    loss, loss_gradient, loss_hessian = _loss_derivatives(problem.vectors, terms)
    is_penalised = np.arange(len(terms)) > 0
    gradient = problem.c * loss_gradient + is_penalised * terms

    def compute_newton_target() -> np.ndarray:
        # A constant column is collinear with the intercept, so its coefficient stays exactly 0.
        is_constant = np.isclose(
            loss_hessian[0] ** 2,
            loss_hessian[0, 0] * loss_hessian.diagonal(),
            rtol=1e-13,
            atol=0,
        )
        is_free = ~(is_constant & is_penalised & (terms == 0))
        target = terms.copy()
        hessian = problem.c * loss_hessian + np.diag(is_penalised)
        target[is_free] -= np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], gradient[is_free]
        )
        return target

    fit = LinearFit(
        terms[1:].tolist(),
        float(terms[0]),
        problem.c * loss + float(terms[1:] @ terms[1:]) / 2,
        0,
    )
    return _SolverState(
        terms, fit, float(np.abs(gradient).max()), compute_newton_target
    )


def _evaluate_objective(problem: _Problem, terms: np.ndarray) -> _SolverState:
    """Compute the objective, its gradient and the aggregates for the next IRLS step in one pass."""
    fit = LinearFit(terms[1:].tolist(), float(terms[0]), math.nan, 0)
    c = problem.c
    rows = problem.vectors.withColumn("z", fit.log_odds(col("features"))).selectExpr(
        "features",
        "(1 - 2 * label) * z AS misfit",
        "weight * (greatest(misfit, 0) + log1p(exp(-abs(z)))) AS loss",
        "(1 - 2 * label) * weight / (1 + exp(-misfit)) AS slope",
        f"weight * greatest(1 / (2 + 2 * cosh(z)), {_MIN_CURVATURE}) AS curvature",
        "z - slope / curvature AS response",
    )
    # Spark sums vectors only with positive weights, so add an offset to `slope` and subtract its contribution later.
    offset = F.abs("slope") + 1
    (
        loss,
        intercept_gradient,
        shifted_sum,
        offset_sum,
        curvature,
        first_moment,
        second_moment,
    ) = rows.agg(
        F.sum("loss"),
        F.sum("slope"),
        Summarizer.sum(col("features"), offset + col("slope")),
        Summarizer.sum(col("features"), offset),
        *(expr(f"sum(curvature * pow(response, {power}))") for power in range(3)),
    ).first()
    gradient = np.append(
        c * intercept_gradient,
        c * (shifted_sum.toArray() - offset_sum.toArray()) + terms[1:],
    )
    response_std = math.sqrt(
        second_moment / curvature - (first_moment / curvature) ** 2
    )
    fit = replace(fit, objective=c * loss + float(terms[1:] @ terms[1:]) / 2)
    # Spark minimises the mean loss, and divides its penalty by the standard deviation of the response.
    return _SolverState(
        terms,
        fit,
        float(np.abs(gradient).max()),
        lambda: _solve_ridge(rows, response_std / (c * curvature)),
    )


def _solve_ridge(rows: DataFrame, penalty: float) -> np.ndarray:
    """Fit a ridge regression of `response`, weighted by `curvature`, and return the intercept and coefficients."""
    ridge = LinearRegression(
        labelCol="response",
        weightCol="curvature",
        regParam=penalty,
        standardization=False,
    )
    model = ridge.setMaxIter(MAX_ITERATIONS).setTol(_RIDGE_TOLERANCE).fit(rows)
    return np.append(model.intercept, model.coefficients.toArray())


def _newton(problem: _Problem, max_iterations: int) -> tuple[_SolverState, int]:
    evaluate = (
        _evaluate_objective_narrow
        if problem.width <= _MAX_DENSE_WIDTH
        else _evaluate_objective
    )
    state, iterations = evaluate(problem, np.zeros(problem.width + 1)), 0
    while (
        iterations < max_iterations
        and state.gradient > _TARGET_GRADIENT * problem.loss_weight
    ):
        direction = state.newton_target() - state.terms
        candidates = (
            evaluate(problem, state.terms + step_length * direction)
            for step_length in _STEP_LENGTHS
        )
        objective_threshold = state.fit.objective * (1 - _MIN_IMPROVEMENT)
        next_state = next(
            (
                candidate
                for candidate in candidates
                if candidate.fit.objective < objective_threshold
            ),
            None,
        )
        if next_state is None:
            break
        state, iterations = next_state, iterations + 1
    return state, iterations


def _limited_memory_bfgs(
    problem: _Problem, max_iterations: int
) -> tuple[_SolverState, int]:
    # Spark minimises the mean loss, so divide the penalty by the total loss weight.
    estimator = LogisticRegression(
        regParam=1 / problem.loss_weight, standardization=False, weightCol="weight"
    )
    model = (
        estimator.setMaxIter(max_iterations)
        .setTol(_TARGET_GRADIENT)
        .fit(problem.vectors)
    )
    return (
        _evaluate_objective(
            problem, np.append(model.intercept, model.coefficients.toArray())
        ),
        model.summary.totalIterations,
    )


_SOLVERS = {"newton": _newton, "l-bfgs": _limited_memory_bfgs}
