"""Fit iterative models to convergence."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

_MAX_ITERATIONS = 5000


def fit_to_convergence(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit to the estimator's tolerance. Raise `ArithmeticError` on reaching the iteration limit."""
    model = estimator.setMaxIter(_MAX_ITERATIONS).fit(train_df)
    summary = model.summary
    iterations = (
        summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
    )
    if iterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"{type(estimator).__name__} did not converge in {iterations} steps"
        )
    return model
