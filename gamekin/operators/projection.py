"""Principal components of sparse vectors by subspace iteration (Halko, Martinsson, Tropp, 2011).

Vectors are long-format tables of `id`, `term` and `weight`. They are never densified or centred;
the mean is subtracted from the small matrix products instead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from gamekin.operators.skew import join_skewed, add_row_number
from gamekin.session import task_count
from gamekin.sources.workspace import materialize

# Number of columns in the dense model, which bounds the data collected and broadcast. In a larger
# vocabulary, several terms are folded into each column.
MODEL_COLUMNS = 65_536

_POWER_ITERATIONS = 4


def assign_term_columns(weights: DataFrame, width: int = MODEL_COLUMNS) -> DataFrame:
    """Assign each term a `column` index below `width` and a `scale` factor within that column.

    Terms are assigned round-robin by descending total squared weight, so the highest-weight terms
    never collide. Each column's scales have unit norm and are weighted by those totals, which makes
    folding an orthogonal projection that best preserves the high-weight terms.
    """
    sum_of_squares = F.sum(col("weight") ** 2).alias("energy")
    terms = materialize(
        weights.groupBy("term").agg(sum_of_squares).withColumn("all", lit(0))
    )
    ranked = add_row_number(
        terms, ["all"], [F.round("energy", 9).desc(), "term"], "place"
    )
    assigned = ranked.withColumn("column", ((col("place") - 1) % width).cast("int"))
    totals = assigned.groupBy("column").agg(F.sum("energy").alias("total"))
    scale = zeroifnull(sqrt(try_divide("energy", "total"))).alias("scale")
    return materialize(
        join_skewed(assigned, totals, ["column"]).select("term", "column", scale)
    )


def to_sparse_rows(weights: DataFrame) -> DataFrame:
    """Return one row per `id` with its sorted column `indices` and summed weights as `values`."""
    return (
        weights.repartition(task_count(weights.sparkSession), "id")
        .groupBy("id", "column")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("id")
        .agg(sort_array(collect_list(struct("column", "weight"))).alias("entries"))
        .select("id", "entries.column", "entries.weight")
        .toDF("id", "indices", "values")
    )


def to_folded_rows(weights: DataFrame, term_columns: DataFrame) -> DataFrame:
    """Apply the mapping from `assign_term_columns` to `weights` and convert to sparse rows."""
    scaled_weight = col("weight") * col("scale")
    return to_sparse_rows(
        weights.join(term_columns, "term").withColumn("weight", scaled_weight)
    )


def fit_projection(
    weights: DataFrame, dimensions: int, width: int = MODEL_COLUMNS
) -> DataFrame:
    """Fit PCA and return each term's `mean` weight and `loadings` on the principal components.

    Components are orthonormal and ordered by descending variance; those beyond the rank of the data
    are zero. `weights` should be materialized.
    """
    n_rows = weights.select("id").distinct().count()
    means = weights.groupBy("term").agg(
        (F.sum("weight") / max(n_rows, 1)).alias("mean")
    )
    if n_rows == 0:
        return means.withColumn("loadings", array_repeat(lit(0.0), dimensions))

    term_columns = assign_term_columns(weights, width)
    terms = materialize(means.join(term_columns, "term"))
    column_means = terms.groupBy("column").agg(
        F.sum(col("mean") * col("scale")).alias("mean")
    )
    mean = column_means.toArrow().sort_by("column")["mean"].to_numpy()
    rows = materialize(to_folded_rows(weights, term_columns).drop("id"))

    sketch = np.random.default_rng(0).normal(
        size=(len(mean), min(3 * dimensions, len(mean)))
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(sketch).Q
        sketch = _gram_product(rows, basis) / n_rows - np.outer(mean, mean @ basis)
    variances, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_idx = np.flatnonzero(variances > 1e-12 * (variances[-1] + mean @ mean))[::-1][
        :dimensions
    ]
    loadings = np.pad(
        basis @ eigenvectors[:, top_idx], [(0, 0), (0, dimensions - len(top_idx))]
    )

    model = pa.table(
        {"column": np.arange(len(mean), dtype=np.int32), "loadings": list(loadings)}
    )
    term_loadings = transform("loadings", lambda x: x * col("scale")).alias("loadings")
    per_term = terms.join(weights.sparkSession.createDataFrame(model), "column")
    return per_term.select("term", "mean", term_loadings)


def project(weights: DataFrame, projection: DataFrame, dimensions: int) -> DataFrame:
    """Return each `id`'s `coordinates` and `full_norm`, its unprojected distance from the mean."""

    def project_column(name: str) -> list[Column]:
        products = (col(name) * col("loadings")[i] for i in range(dimensions))
        return [coalesce(F.sum(product), lit(0.0)) for product in products]

    mean_sq_norm, *offsets = projection.agg(
        coalesce(F.sum(col("mean") ** 2), lit(0.0)), *project_column("mean")
    ).first()
    coordinates = [
        value - offset for value, offset in zip(project_column("weight"), offsets)
    ]
    sq_norm_delta = col("weight") * (col("weight") - 2 * coalesce("mean", lit(0.0)))
    return (
        weights.join(projection, "term", "left")
        .groupBy("id")
        .agg(
            array(*coordinates).alias("coordinates"),
            sqrt(greatest(F.sum(sq_norm_delta) + mean_sq_norm, lit(0.0))).alias(
                "full_norm"
            ),
        )
    )


def _gram_product(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute X'X times `basis` by aggregating per-partition partial sums."""
    broadcast_basis = rows.sparkSession.sparkContext.broadcast(basis.T.copy())

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(broadcast_basis.value)
        for batch in batches:
            row_idx = batch["indices"].value_parent_indices().to_numpy()
            indices, values = (
                batch[name].flatten().to_numpy() for name in ("indices", "values")
            )
            for basis_vector, acc in zip(broadcast_basis.value, total):
                coordinates = np.bincount(row_idx, values * basis_vector[indices])
                acc += np.bincount(indices, values * coordinates[row_idx], len(acc))
        nonzero_cols = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch(
            [nonzero_cols, *total[:, nonzero_cols]], ["column", *dim_names]
        )

    dim_names = [f"d{i}" for i in range(basis.shape[1])]
    schema = ", ".join(["column bigint", *(f"{name} double" for name in dim_names)])
    sums = (
        rows.mapInArrow(sum_partition, schema)
        .groupBy("column")
        .sum(*dim_names)
        .toArrow()
    )
    broadcast_basis.unpersist()
    product = np.zeros_like(basis)
    product[sums["column"].to_numpy()] = np.column_stack(sums.columns[1:])
    return product
