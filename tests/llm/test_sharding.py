import zlib
from collections import Counter

import numpy as np
import pytest

from ridetime.llm import queries, sharding
from ridetime.relations import create_small_df
from tests.llm import corpora


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list) -> None:
    sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize("shards", [1, 2, 24, 100_000])
def test_vectorised_jump_hash_matches_reference(shards):
    keys = np.random.default_rng(0).integers(2**64, size=2000, dtype=np.uint64)
    expected = [reference_jump_hash(key, shards) for key in keys.tolist()]
    assert sharding.jump_hash(keys, shards).tolist() == expected


def test_adding_shard_moves_proportional_share_of_rows_to_new_shard_only(spark):
    reassigned_rows = sharding.find_reassigned_rows(
        spark.range(20_000).toDF("doc_id"), 9, 10
    ).collect()
    assert {row.new_shard for row in reassigned_rows} == {9}
    assert len(reassigned_rows) == pytest.approx(2000, rel=0.1)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = corpora.make_edge_case_rows() + [
        (7, f"text {n}", None, None, None) for n in range(300)
    ]
    docs_df = corpora.with_conflicting_columns(
        create_small_df(spark, rows, corpora.DOCUMENTS_SCHEMA)
    )
    first_run, second_run = (
        sharding.assign_shards(docs_df.repartition(n), 5).collect() for n in (1, 7)
    )
    assert Counter(row[:5] for row in first_run) == Counter(rows)
    assert set(first_run) == set(second_run)
    assert len({(row.doc_id, row.shard) for row in first_run}) == len(
        {row[0] for row in rows}
    )
    assert_contiguous_slots(first_run)


def test_shards_round_trip_through_parquet(spark, tmp_path):
    docs_df = corpora.make_documents(spark, [f"text {n}" for n in range(50)])
    sharding.write_shards(docs_df, str(tmp_path / "shards"), 3)
    stored_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(row[:2] for row in stored_rows) == sorted(
        map(tuple, docs_df.collect())
    )
    assert_contiguous_slots(stored_rows)


def test_empty_input_returns_no_shards(spark):
    assert sharding.assign_shards(corpora.make_documents(spark, []), 3).collect() == []


def test_manifest_describes_every_document(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_table(spark, data_dir, "documents").collect()
    contents = {doc.doc_id: doc.text.encode() for doc in docs}
    rows = queries.document_shards(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == [
        (key, len(data) + 8, zlib.crc32(data), "key")
        for key, data in sorted(contents.items())
    ]
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(rows)
