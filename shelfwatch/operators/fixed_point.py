"""Solve `x = c + M x` for a sparse matrix, with the vector and matrix stored as DataFrames.

Plain fixed-point iteration needs over a hundred joins to converge. This solver accelerates it by
combining a few iterations at a time with reduced rank extrapolation (equivalent to restarted
GMRES). Only their inner products, a few dozen numbers, are collected to the driver.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.batches import union_batches
from shelfwatch.operators.skew import (
    force_shuffle_join,
    skew_join,
    repartition_for_parallelism,
)
from shelfwatch.sources.storage import checkpoint, materialize_to_parquet

_STEPS_PER_CYCLE = 8
# Matrix entries per additional core used, and the maximum entries per task.
_CORE_ROWS, _TASK_ROWS = 25_000, 500_000


class SparseMatrix:
    """A sparse matrix partitioned once by source, so each iteration shuffles only the vector.

    A source with more than `rows_per_slice` entries is salted into slices, and its vector value is
    replicated to each. A null-weight self-loop per unknown carries its earlier values through an
    iteration. Cached partitions lost with an executor are rebuilt from Parquet.
    """

    def __init__(self, factor: DataFrame, unknowns: DataFrame, rows_per_slice: int):
        self_loops = unknowns.select("node", F.col("node").alias("target"))
        entries = factor.withColumnRenamed("source", "node")
        entries = materialize_to_parquet(
            entries.unionByName(self_loops, allowMissingColumns=True), "matrix"
        )
        slice_counts = entries.groupBy("node").agg(
            F.ceil(F.count("*") / rows_per_slice).alias("slices")
        )
        self._crowded = materialize_to_parquet(
            slice_counts.filter("slices > 1"), "crowded"
        )
        self._keys = ["node"] if self._crowded.isEmpty() else ["node", "slice"]
        salted = self._sliced(entries, F.pmod(F.xxhash64("target"), F.col("slices")))
        self.entries = (
            repartition_for_parallelism(salted, *self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )
        # Spark only knows a cached DataFrame's partitioning once the cache is materialized.
        self.entries.count()

    def _sliced(self, df: DataFrame, salt: Column) -> DataFrame:
        if "slice" not in self._keys:
            return df
        with_slice_counts = skew_join(df, self._crowded, ["node"], "left").fillna(
            {"slices": 1}
        )
        return with_slice_counts.withColumn("slice", salt).drop("slices")

    def multiply(
        self, state: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Multiply the matrix by the `flow` column, preserving the unknowns' `passthrough_cols`."""
        passthrough_aggs = (
            F.expr(f"max({name}) FILTER (WHERE weight IS NULL) AS {name}")
            for name in passthrough_cols
        )
        replicated = self._sliced(
            state, F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        return (
            self.entries.join(force_shuffle_join(replicated), self._keys)
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.zeroifnull(F.sum(F.col("flow") * F.col("weight"))).alias("flow"),
                *passthrough_aggs,
            )
        )


def _create_iteration_session(spark: SparkSession) -> SparkSession:
    """Copy the caller's session so that config changes do not affect other queries.

    Adaptive query execution is disabled to keep checkpointed vectors co-partitioned with the
    matrices.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def _tasks_per_step(num_entries: int, num_cores: int) -> int:
    """Return the number of shuffle partitions per iteration, based on the matrix size.

    The session's setting is tuned for much larger tables, and each of the dozens of iterations
    writes a shuffle block for every pair of tasks.
    """
    return max(
        1,
        min(num_cores, math.ceil(num_entries / _CORE_ROWS)),
        math.ceil(num_entries / _TASK_ROWS),
    )


def _iterate(state: DataFrame, matrices: Sequence[SparseMatrix]) -> DataFrame:
    """Run one cycle of plain iterations from residual `r0`, adding residuals `r1`, `r2`, etc.

    Each result is checkpointed separately, so all iterations share one narrow query plan that is
    compiled once.
    """
    iterates, vector = state, state.select("node", F.col("r0").alias("flow"))
    for step in range(1, _STEPS_PER_CYCLE + 1):
        for matrix in matrices:
            vector = matrix.multiply(vector)
        vector = checkpoint(vector)
        iterates = union_batches(iterates, vector.toDF("node", f"r{step}"))
    columns = (F.max(name).alias(name) for name in iterates.drop("node").columns)
    return checkpoint(iterates.groupBy("node").agg(*columns))


def _least_squares(
    df: DataFrame, columns: Sequence[Column], target: Column
) -> list[float]:
    """Return the least-squares weights that fit `target` as a linear combination of `columns`."""
    terms = [*columns, target]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = df.agg(*(F.sum(terms[i] * terms[j]) for i, j in index_pairs)).first()
    inner_products = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(index_pairs, sums):
        inner_products[i, j] = inner_products[j, i] = total or 0.0
    scale = np.sqrt(np.diag(inner_products)[:-1])
    scale[scale == 0] = 1.0
    gram = inner_products[:-1, :-1] / scale / scale[:, None]
    return (
        np.linalg.lstsq(gram, inner_products[:-1, -1] / scale, rcond=1e-13)[0] / scale
    ).tolist()


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Return the better of the last iterate and the extrapolation, with its residual's max norm."""
    *earlier, last = residuals = [
        F.col(f"r{step}") for step in range(_STEPS_PER_CYCLE + 1)
    ]
    deltas = [before - after for before, after in zip(earlier, residuals[1:])]
    weights = _least_squares(iterates, deltas, last)
    extrapolated = last - sum(weight * delta for weight, delta in zip(weights, deltas))
    norms = (
        agg_fn(F.abs(residual))
        for residual in (extrapolated, last)
        for agg_fn in (F.sum, F.max)
    )
    extrapolated_l1, extrapolated_max, last_l1, last_max = (
        norm or 0.0 for norm in iterates.agg(*norms).first()
    )

    value = F.col("value") + sum(earlier)
    # Extrapolation minimizes only the 2-norm. Rejecting a worse 1-norm ensures convergence.
    if extrapolated_l1 > last_l1:
        return iterates.select("node", value.alias("value"), last.alias("r0")), last_max
    value += sum(weight * residual for weight, residual in zip(weights, earlier))
    return (
        iterates.select("node", value.alias("value"), extrapolated.alias("r0")),
        extrapolated_max,
    )


def solve_fixed_point(
    constant: DataFrame,
    factors: Sequence[DataFrame],
    tolerance: float = 1e-10,
    max_cycles: int = 200,
    rows_per_slice: int = 500_000,
) -> DataFrame:
    """Solve for `x` as `(node, value)` rows, iterating until no residual exceeds `tolerance`.

    `constant` holds `c` as `(node, value)` for every unknown. `M` applies the `factors` in order,
    each a table of `(source, target, weight)`, and must be a contraction in the 1-norm or 2-norm.
    Each task handles about `rows_per_slice` entries of one source; this never affects the solution.
    """
    spark = constant.sparkSession
    session = _create_iteration_session(spark)
    initial_state = constant.select(
        "node", F.lit(0.0).alias("value"), F.col("value").alias("r0")
    )
    state, *factors = (
        materialize_to_parquet(table, "equations", session)
        for table in (initial_state, *factors)
    )
    num_entries = state.count() + max((factor.count() for factor in factors), default=0)
    num_partitions = _tasks_per_step(num_entries, spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    matrices = [SparseMatrix(factor, state, rows_per_slice) for factor in factors]
    try:
        for _ in range(max_cycles):
            state, residual = _extrapolate(_iterate(state, matrices))
            if residual <= tolerance:
                return materialize_to_parquet(
                    state.select("node", "value"), "solution", spark
                )
    finally:
        for matrix in matrices:
            matrix.entries.unpersist()
    raise ArithmeticError(
        f"no fixed point within {tolerance} after {max_cycles} cycles"
    )
