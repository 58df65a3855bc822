"""Toxicity scoring with a convolutional network and per-language thresholds.

The model is trained in a single process on a bounded sample, with the text as its only feature.
Scoring is a scan without a shuffle. Thresholds are calibrated on a score histogram of the held-out
labelled documents.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    struct,
    xxhash64,
)

from gamekin.llm.documents import bounded_sample, join_with_bloom_filter, text_or_empty
from gamekin.llm.text_cnn import Encoded, TextCnn, TrainingConfig, train
from gamekin.llm.words import CHUNK_BYTES, pieces
from gamekin.sources.workspace import materialize, stored, temporary_tables

# Limits on the training sample, which also bound the size of the broadcast model.
MAX_DOCUMENTS = 10_000
MAX_BYTES = 32 << 20
# A language with fewer labelled documents in either class uses the default threshold.
MIN_EXAMPLES = 10
DEFAULT_THRESHOLD = 0.5
# Minimum fraction of labels held out for threshold calibration, even when labels are scarce.
_MIN_CALIBRATION_FRACTION = 0.15
_BINS = 200


def split_labels(
    labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> tuple[DataFrame, DataFrame]:
    """Deterministically split labels into training and calibration sets.

    The training set is capped at roughly `max_documents` rows. `labels` has columns `doc_id` and
    `toxic`. Values other than 0 and 1 are ignored, and an id with both counts as toxic.
    """
    valid_labels = materialize(_clean_labels(labels))
    fraction = min(
        max_documents / max(valid_labels.count(), 1), 1 - _MIN_CALIBRATION_FRACTION
    )
    is_train = xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction
    return valid_labels.where(is_train), valid_labels.where(~is_train)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> TextCnn:
    """Train on up to `max_documents` untruncated labelled texts totalling at most `max_bytes`.

    Duplicate texts count once.
    """
    with temporary_tables():
        valid_labels = materialize(_clean_labels(labels))
        examples = join_with_bloom_filter(
            docs.select(_doc_id_column(), text_or_empty().alias("text")),
            valid_labels,
            ["doc_id"],
        )
        examples = examples.select("text", "toxic")
        sample = bounded_sample(
            examples, valid_labels.count(), "text", max_documents, max_bytes
        ).toArrow()
    chunks = pieces(sample.to_batches(), n_bytes=CHUNK_BYTES // 4)
    encoded_chunks = (Encoded.of(chunk["text"], training) for chunk in chunks)
    texts = [text for encoded in encoded_chunks for text in encoded.apart()]
    return train(texts, sample["toxic"].to_numpy(), training)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return each row's `doc_id`, `lang` and a `score` in [0, 1] that depends only on its text.

    Null and empty texts are scored as texts with no words.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        model._replace(training=None)._asdict()
    )
    training = model.training

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = TextCnn(**broadcast_model.value)._replace(training=training)
        slot_rows = local_model.slot_rows()
        for chunk in pieces(batches, n_bytes=CHUNK_BYTES // 2):
            scores = pa.array(
                local_model.scores(chunk["text"], slot_rows), pa.float64()
            )
            yield chunk.drop_columns("text").append_column("score", scores)

    texts = docs.select(
        _doc_id_column(), col("lang").cast("string"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(score_batches, "doc_id bigint, lang string, score double")


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Return the `threshold` that maximizes F1 over the labelled `scores` of each `lang`.

    `labels` should be held out from training. Ties go to the threshold closest to the default.
    A null `lang` is treated as its own language.
    """
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("bin"))
    n_toxic, n_clean = (F.sum(name).over(lang_window) for name in ("toxic", "clean"))
    true_pos, false_pos = (F.sum(name).over(desc_window) for name in ("toxic", "clean"))
    # Every threshold from just above the next non-empty bin up to this one flags the same rows.
    lower_bound = (lead("bin", default=-1).over(desc_window) + 1) / _BINS
    threshold = least(greatest(lower_bound, lit(DEFAULT_THRESHOLD)), col("bin") / _BINS)
    ranking_key = struct(
        (2 * true_pos / (true_pos + false_pos + n_toxic)).alias("f1"),
        (-F.abs(threshold - DEFAULT_THRESHOLD)).alias("nearness"),
        threshold.alias("threshold"),
    )
    return (
        scores.join(_clean_labels(labels), "doc_id")
        .groupBy("lang", floor(col("score") * _BINS).alias("bin"))
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
        .select(
            "lang",
            ranking_key.alias("merit"),
            least(n_toxic, n_clean).alias("n_examples"),
        )
        .where(col("n_examples") >= min_examples)
        .groupBy("lang")
        .agg(F.max("merit")["threshold"].alias("threshold"))
    )


@stored
def flag_toxic(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    max_documents: int = MAX_DOCUMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `score`, per-language `threshold` and `flagged` status.

    At most `max_documents` labels train the model, and the rest calibrate the thresholds. Duplicate
    rows are preserved. Nothing is flagged if there are no usable labels.
    """
    train_labels, calibration_labels = split_labels(labels, max_documents)
    scores = materialize(
        score_toxicity(docs, fit_toxicity(docs, train_labels, training, max_documents))
    )
    thresholds = materialize(calibrate_thresholds(scores, calibration_labels))
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return scores.join(
        thresholds, scores["lang"].eqNullSafe(thresholds["lang"]), "left"
    ).select(
        scores["*"],
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("flagged"),
    )


def _doc_id_column() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def _clean_labels(labels: DataFrame) -> DataFrame:
    toxic = col("toxic").cast("int")
    return (
        labels.where(toxic.isin(0, 1))
        .groupBy(_doc_id_column())
        .agg(F.max(toxic).alias("toxic"))
    )
