"""Convert long-format weight tables into model inputs."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from gamekin.plans.labels import CHANNEL_KEY, GAME_KEY
from gamekin.plans.model import SimilarityModel
from gamekin.sources.workspace import materialize


def get_normalized_weights(model: SimilarityModel) -> DataFrame:
    """Return `id`, `term` and L2-normalized `weight` of non-zero candidate vectors, per channel."""
    weights = model.weights.where(col("weight") > 0)
    norms = weights.groupBy(*GAME_KEY).agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    normalized = weights.join(
        materialize(norms.join(model.candidate_ids, GAME_KEY)), GAME_KEY
    ).select(
        *CHANNEL_KEY,
        col("walletgameid").alias("id"),
        "term",
        (col("weight") / col("length")).alias("weight"),
    )
    return materialize(normalized)


def to_ml_vectors(sparse_rows: DataFrame, width: int) -> DataFrame:
    """Convert `indices` and `values` to a materialized table of `id` and Spark ML `features`."""
    vector_struct = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(width).alias("size"),
        "indices",
        "values",
    )
    df = sparse_rows.select("id", vector_struct.alias("features"))
    schema = StructType([df.schema["id"], StructField("features", VectorUDT())])
    arrow_schema = to_arrow_schema(schema)

    # Spark SQL cannot cast a struct to VectorUDT; an Arrow round trip can, with no per-row work.
    def cast_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.cast(arrow_schema) for batch in batches)

    return materialize(df.mapInArrow(cast_batches, schema))
