"""Helpers for building small synthetic test corpora."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CLASHING_NAMES = (
    """ordinal text_hash row rest words line place bag first count start size hash
    prefix bucket origin block epoch n_tokens score toxic threshold seed at tokens rn match
    directory notices _slot a.b""".split()
)


def random_text(n_words: int, seed: int | str, vocabulary: int = 5_000) -> str:
    """Generate random words. With the default vocabulary, distinct texts share no passage."""
    rng = Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join("w" + word_id.translate(_DIGITS_TO_LETTERS) for word_id in word_ids)


def replace_words(text: str, positions, seed: int | str = 0) -> str:
    """Replace the words at the given positions with synthetic ones."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"x{seed}y{position}".translate(_DIGITS_TO_LETTERS)
    return " ".join(words)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    defaults = (None, None, "en", "web")
    records = [dict(zip(SCHEMA.names, (*row, *defaults[len(row) :]))) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(f"own {name}").alias(name) for name in CLASHING_NAMES))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
    )


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioubdklm")
