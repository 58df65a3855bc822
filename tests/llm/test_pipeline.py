from pathlib import Path

import corpus_pipeline
from gamekin.sources.workspace import materialize, get_shared_dir
from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
)

ITEM = random_text(30, "item")


def write_documents(spark, directory, docs):
    docs.write.parquet(f"{directory}/documents.parquet")
    benchmark = spark.createDataFrame([(1, ITEM)], ["item_id", "text"])
    benchmark.write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [
        (n, random_text(100, n), "en", "large" if n < 60 else None) for n in range(80)
    ]
    clean += [
        (None, random_text(100, "no id"), None, None),
        (80, random_text(20_000, "long"), "en", "large"),
    ]
    low_quality = [(100, None), (101, ""), (102, "spam " * 99)]
    duplicates = [clean[0], (110, clean[1][1]), (111, replace_words(clean[2][1], [50]))]
    contaminated = [(120, f"{random_text(70, 'leak')} {ITEM}")]
    docs = with_clashing_columns(
        documents(spark, clean + low_quality + duplicates + contaminated)
    )
    input_dir = write_documents(spark, tmp_path, docs)
    columns = docs.columns
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, input_dir))
        ids_by_stage.append(
            sorted((row.doc_id for row in docs.select("doc_id").collect()), key=str)
        )

    for actual_ids, expected_rows in zip(
        ids_by_stage, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        assert actual_ids == sorted((row[0] for row in expected_rows), key=str)
    assert ids_by_stage[3].count(70) > 1 and not set(range(60)) | {80} <= set(
        ids_by_stage[3]
    )
    assert ids_by_stage[4] == ids_by_stage[3] and docs.columns == [*columns, "shard"]


def test_empty_corpus_leaves_only_empty_shards_directory(spark, tmp_path):
    input_dir = write_documents(spark, tmp_path, documents(spark, []))
    shared_dir = Path(get_shared_dir(spark))
    existing_paths = set(shared_dir.glob("*"))
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
    assert [path.name[:6] for path in set(shared_dir.glob("*")) - existing_paths] == [
        "shards"
    ]
