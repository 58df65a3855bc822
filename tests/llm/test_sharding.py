from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, xxhash64

from gamekin.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import assert_same_rows

LIMIT = 2_000
ROWS = [(n, "é" * (n * n % 97)) for n in range(700)]


def collect_shards(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.select("doc_id", "text", "shard").collect():
        shards[row.shard].append((row.doc_id, row.text))
    return shards


def size(rows):
    return sum(len((text or "").encode()) + 1 for _, text in rows)


def test_shard_assignment_matches_recursive_bucket_splitting(spark):
    # Rows close to the shard size limit force splits far beyond the hash directory's first level.
    rows = ROWS + [(1000 + n, "x" * (1_500 + 20 * n)) for n in range(60)]
    docs = documents(spark, rows)
    hashes = docs.select("doc_id", xxhash64("doc_id")).collect()
    hash_bits = {doc_id: f"{value % 2**64:064b}" for doc_id, value in hashes}

    def split_bucket(prefix):
        bucket_rows = [row for row in rows if hash_bits[row[0]].startswith(prefix)]
        if size(bucket_rows) <= LIMIT or len(bucket_rows) == 1:
            return [(doc_id, f"h{prefix}") for doc_id, _ in bucket_rows]
        return split_bucket(prefix + "0") + split_bucket(prefix + "1")

    assert_same_rows(
        assign_shards(docs, LIMIT).select("doc_id", "shard"), split_bucket("")
    )


def test_new_documents_only_split_shards(spark):
    before_df, after_df = (
        assign_shards(documents(spark, rows), LIMIT) for rows in (ROWS[:650], ROWS)
    )
    new_shard_by_doc = {row.doc_id: row.shard for row in after_df.collect()}
    shard_pairs = [
        (row.shard, new_shard_by_doc[row.doc_id]) for row in before_df.collect()
    ]
    assert all(new.startswith(old) for old, new in shard_pairs)
    assert sum(old == new for old, new in shard_pairs) > 400


def test_write_shards_preserves_edge_case_rows_within_size_limit(spark, tmp_path):
    rows = [*ROWS[:60], (100, None, None, None), (101, ""), (102, "long " * 40_000)]
    rows += [(7, "a copy")] * 3_000 + [(None, "x" * n) for n in range(150)]
    docs = with_clashing_columns(documents(spark, rows))
    written_df = write_shards(
        docs.withColumn("shard", lit(5)), str(tmp_path / "shards"), LIMIT
    )
    assert_same_rows(written_df.drop("shard"), docs)
    shards = collect_shards(written_df)
    assert all(
        size(shard_rows) <= LIMIT or len(shard_rows) == 1
        for shard_rows in shards.values()
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(shards) < 50
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents(spark, []), str(tmp_path / "shards"))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()
