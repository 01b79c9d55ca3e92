import pytest

from ridetime.llm.__main__ import main


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        ("document_fingerprints", "documents", "doc_id"),
        ("formatted_conversations", "conversations", "conv_id"),
    ],
)
def test_query_writes_one_row_per_key(spark, data_root, tmp_path, query, table, key):
    data_dir = data_root / "sf0.001"
    output_path = str(tmp_path / "result")
    main([query, str(data_dir), "--output", output_path])
    keys_df = (
        spark.read.parquet(str(data_dir / f"{table}.parquet")).select(key).distinct()
    )
    assert sorted(spark.read.parquet(output_path).select(key).collect()) == sorted(
        keys_df.collect()
    )
