import random
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from ridetime.llm import queries
from ridetime.relations import create_small_df
from ridetime.sources.scratch import working_copies
from tests.llm import corpora


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(17)
    footer = "the same footer stands below each of these pages"
    clean_texts = [
        f"{corpora.generate_text(rng, 100)}\n{corpora.generate_text(rng, 100)}"
        for _ in range(40)
    ]
    near_duplicate = clean_texts[5].replace("\n", " ") + " more"
    texts = [f"{text}\n{footer}" for text in clean_texts] + [
        None,
        "1 2 3",
        clean_texts[4],
        near_duplicate,
    ]
    rows = [(n, text, "xx", "web", 0) for n, text in enumerate(texts)]
    rows.append((99, corpora.generate_text(rng, 50, "αβγδεζηθ"), None, "web", 0))
    create_small_df(spark, rows, corpora.DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    model = sentencepiece.SentencePieceProcessor(
        queries.tokenizer_file(queries.PIECE_MODEL)
    )
    decoded = {row.doc_id: model.decode(row.ids) for row in encoded}
    assert decoded == dict(enumerate([texts[0], *clean_texts[1:]]))
    assert Counter(Counter(row.doc_id for row in encoded).values()) == {1: 20, 2: 20}
    assert all(row.is_lossless for row in encoded)


@pytest.mark.parametrize(
    "rows", [corpora.make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_stages_preserve_document_schema_despite_conflicting_columns(spark, rows):
    docs_df = create_small_df(spark, rows, corpora.DOCUMENTS_SCHEMA)
    with working_copies(spark, "test") as materialize:
        for _, stage in corpus_pipeline.STAGES:
            assert (
                docs_df.dtypes
                == create_small_df(spark, [], corpora.DOCUMENTS_SCHEMA).dtypes
            )
            docs_df = materialize(
                stage(spark, corpora.with_conflicting_columns(docs_df), "")
            )
        assert docs_df.isEmpty() == (not rows)
