"""Logistic regression that trains on scalar columns and scores with a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.models.convergence import fit_to_convergence


def fit_probability(
    df: DataFrame, feature_columns: Sequence[str], label_column: str
) -> Column:
    """Fit a logistic regression on a boolean label and return its probability expression.

    Null features are treated as 0. Unless both classes are present, the result is the
    Laplace-smoothed positive rate.
    """
    values = [F.zeroifnull(F.col(name).cast("double")) for name in feature_columns]
    total, positives = df.agg(F.count(label_column), F.count_if(label_column)).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    train_df = df.dropna(subset=label_column).select(
        array_to_vector(F.array(*values)).alias("features"),
        F.col(label_column).cast("double").alias("label"),
    )
    model = fit_to_convergence(
        LogisticRegression(regParam=1 / total, tol=1e-4), train_df
    )
    terms = (
        float(weight) * value
        for weight, value in zip(model.coefficients.toArray(), values)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
