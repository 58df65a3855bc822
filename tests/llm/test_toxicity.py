import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from gamekin.llm import jobs
from gamekin.llm.text_cnn import Encoded, TrainingConfig, train
from gamekin.llm.toxicity import calibrate_thresholds, flag_toxic
from gamekin.sources.catalogue import read_source
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import assert_same_rows

FAST_TRAINING = TrainingConfig(steps=200)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def train_classifier(texts, targets, config):
    return train(Encoded.of(pa.array(texts), config).apart(), np.array(targets), config)


def test_gradients_match_finite_differences():
    texts = pa.array([random_text(12, n, 9) for n in range(6)])
    targets = np.array([0, 1] * 3)
    model = train_classifier(texts, targets, TrainingConfig(steps=3))
    model = model._make([*model[:2], *(weights.astype(float) for weights in model[2:])])
    slots, bounds = Encoded.of(texts, model.training)
    gradients = model.gradients(Encoded(model.slot_rows()[slots], bounds), targets)

    def compute_loss(name, delta):
        perturbed_model = model._replace(**{name: getattr(model, name) + delta})
        return -np.log(
            np.abs(1 - targets - perturbed_model.scores(texts, model.slot_rows()))
        ).mean()

    for name, gradient in zip(model._fields[2:], gradients):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        slope = (compute_loss(name, step) - compute_loss(name, -step)) / 2e-3
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.02)


def test_wide_filters_learn_word_order():
    # The insult is made up for the test.
    bigrams = ["turnip you", "you turnip"]
    texts = [
        f"{random_text(5, n, 30)} {bigrams[n % 2]} {random_text(5, -n, 30)}"
        for n in range(500)
    ]
    model = train_classifier(texts[:400], [0, 1] * 200, TrainingConfig())
    scores = model.scores(pa.array(texts[400:]), model.slot_rows())
    assert ((scores >= 0.5) == [False, True] * 50).mean() >= 0.95


def test_flags_insults_at_any_position_in_edge_case_rows(spark):
    # The insults are made up for the test.
    train_rows = [
        (n, random_text(40, n, 300) + (" Turnip!" if n % 5 == 0 else ""))
        for n in range(300)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    long_text = random_text(60_000, 1, 300)
    edge_case_rows = [
        (500, long_text),
        (501, f"{long_text} turnip"),
        (502, None),
        (503, ""),
    ]
    edge_case_rows += [(None, "TURNIP", None)] * 2
    docs = with_clashing_columns(documents(spark, train_rows + edge_case_rows))
    result = flag_toxic(docs, labels(spark, label_rows), FAST_TRAINING).where(
        "doc_id >= 500 OR doc_id IS NULL"
    )
    expected = [
        (500, False),
        (501, True),
        (None, True),
        (None, True),
        (502, False),
        (503, False),
    ]
    assert_same_rows(
        result.where("score BETWEEN 0 AND 1").select("doc_id", "flagged"), expected
    )


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"en": (0.1, 0.9), "de": (0.1, 0.3), None: (0.7, 0.9)}
    rows = [
        (lang, class_scores[n % 2], n % 2)
        for lang, class_scores in scores_by_lang.items()
        for n in range(20)
    ]
    rows = [
        (n, *row) for n, row in enumerate([*rows, ("rare", 0.2, 1), ("rare", 0.1, 0)])
    ]
    scores = spark.createDataFrame(
        rows, "doc_id bigint, lang string, score double, toxic int"
    )
    thresholds = calibrate_thresholds(scores.drop("toxic"), scores)
    assert_same_rows(thresholds, [("en", 0.5), ("de", 0.3), (None, 0.705)])


def test_handles_empty_documents_or_labels(spark):
    assert flag_toxic(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()
    unlabelled_df = flag_toxic(documents(spark, [(1, "some text")]), labels(spark, []))
    assert_same_rows(unlabelled_df.select("doc_id", "flagged"), [(1, False)])


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    report = jobs.toxicity_report(spark, sample_dir).where("held_out")
    labelled_df = report.join(read_source(spark, sample_dir, "labels"), "doc_id")
    fraction_correct = avg((col("predicted") == col("toxic")).cast("int"))
    recall_by_label = dict(labelled_df.groupBy("toxic").agg(fraction_correct).collect())
    assert recall_by_label[0] >= 0.95 and recall_by_label[1] >= 0.8
