import hashlib
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ridetime.llm import pieces, queries
from ridetime.llm.tasks import BoundedCache
from ridetime.llm.token_counts import count_tokens
from ridetime.relations import create_small_df
from tests.llm import corpora


@pytest.fixture(scope="module")
def byte_file() -> str:
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def piece_file() -> str:
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(piece_file):
    return sentencepiece.SentencePieceProcessor(model_file=piece_file)


@pytest.fixture(scope="module")
def texts(library) -> list[str | None]:
    """Return edge-case texts, concatenated vocabulary pieces and random Unicode characters."""
    rng = random.Random(8)
    vocab_pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(library.vocab_size())
    ]
    characters = [chr(n) for n in range(0x33480) if not 0xD800 <= n < 0xE000]
    return [
        *corpora.EDGE_CASE_TEXTS,
        *corpora.EDGE_CASE_TEXTS,
        corpora.generate_text(rng, 60_000),
        "".join(corpora.generate_words(rng, 3000)),
        *("".join(rng.choices(vocab_pieces, k=30)) for _ in range(300)),
        *("".join(rng.choices(" \n\t\r'stelv.1-=", k=80)) for _ in range(300)),
        *(" a".join(rng.choices(characters, k=6)) for _ in range(500)),
    ]


@pytest.mark.parametrize("table_entries", [0, 50, 1 << 16])
def test_token_counts_match_reference_for_any_broadcast_table_size(
    spark, texts, byte_file, table_entries
):
    encodings = Tokenizer.from_file(byte_file).encode_batch(
        [text or "" for text in texts]
    )
    docs_df = corpora.with_conflicting_columns(
        corpora.make_documents(spark, texts).coalesce(2)
    )
    counts_df = count_tokens(docs_df, byte_file, table_entries)
    assert counts_df.columns == docs_df.columns
    assert corpora.collect_column_by_doc_id(counts_df, "n_tokens") == list(
        map(len, encodings)
    )


def test_encoding_and_decoding_match_sentencepiece(spark, texts, piece_file, library):
    docs_df = corpora.with_conflicting_columns(
        corpora.make_documents(spark, texts).coalesce(2)
    )
    expected_ids = library.encode([text or "" for text in texts])
    two_step_df = pieces.decode_pieces(
        pieces.encode_pieces(docs_df, piece_file), piece_file
    )
    for result_df in (pieces.round_trip(docs_df, piece_file), two_step_df):
        rows = sorted(result_df.collect())
        assert [row.ids for row in rows] == expected_ids
        assert [row.decoded for row in rows] == [
            library.decode(ids) for ids in expected_ids
        ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, piece_file, library):
    rng = random.Random(9)
    id_pool = [0, 1, 2, 2, 35, *range(125, 300), *[library.piece_to_id("▁")] * 9]
    id_lists = [rng.choices(id_pool, k=rng.randint(1, 7)) for _ in range(3000)]
    ids_df = create_small_df(
        spark, enumerate(id_lists), "doc_id long, ids array<int>"
    ).coalesce(1)
    decoded = corpora.collect_column_by_doc_id(
        pieces.decode_pieces(ids_df, piece_file), "decoded"
    )
    assert decoded == [library.decode(ids) for ids in id_lists]


def test_decoding_handles_null_and_out_of_vocabulary_ids(spark, piece_file, library):
    id_lists = [None, [], [None, 300], [-1, 10**6]]
    ids_df = create_small_df(
        spark, enumerate(id_lists), "doc_id long, ids array<int>"
    ).coalesce(1)
    decoded = corpora.collect_column_by_doc_id(
        pieces.decode_pieces(ids_df, piece_file), "decoded"
    )
    assert decoded == ["", "", library.decode([300]), library.decode([0, 0])]


def test_empty_input_returns_no_rows(spark, byte_file, piece_file):
    assert count_tokens(corpora.make_documents(spark, []), byte_file).collect() == []
    assert (
        pieces.round_trip(corpora.make_documents(spark, []), piece_file).collect() == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            corpora.make_documents(spark, []),
            queries.tokenizer_file("word_bpe_49k.json"),
        )


def test_worker_cache_enforces_size_limits():
    cache = BoundedCache(str.upper, max_entries=3, max_key_length=4)
    assert [cache[key] for key in [*"abcdefg", "too long"]] == [*"ABCDEFG", "TOO LONG"]
    assert list(cache) == ["g"]


def test_queries_match_reference_tokenizers(spark, data_root, byte_file, library):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = str(data_root / "sf0.001")
    tokenizer = Tokenizer.from_file(byte_file)
    expected_counts, expected_digests = [], []
    for doc in sorted(queries.read_table(spark, data_dir, "documents").collect()):
        count = len(tokenizer.encode(doc.text))
        ids = library.encode(doc.text)
        expected_counts.append((doc.doc_id, len(doc.text.encode()), count, count > 512))
        ids_csv = ",".join(map(str, ids))
        expected_digests.append(
            (
                doc.doc_id,
                len(ids),
                compute_digest(ids_csv),
                compute_digest(library.decode(ids)),
            )
        )
    assert (
        sorted(queries.document_token_counts(spark, data_dir).collect())
        == expected_counts
    )
    assert sorted(queries.piece_digests(spark, data_dir).collect()) == expected_digests
