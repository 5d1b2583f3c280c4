"""Test encoding, decoding and token counting against the SentencePiece library."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from cartsignal.llm import queries
from cartsignal.llm.encoding import decode, encode
from cartsignal.llm.pieces import MAX_WORD_BYTES, load_vocabulary
from cartsignal.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus,
    generate_text,
    read_table_rows,
)
from tests.support import collect_dicts, frame, get_physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def bpe():
    return load_vocabulary()


def build_unigram_vocabulary(bpe, path, byte_fallback):
    """Build a unigram vocabulary from a subset of the BPE pieces, using few distinct random scores so many segmentations tie."""
    model = ModelProto.FromString(bpe.model)
    rng = random.Random(3)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        byte_fallback,
    )
    model.normalizer_spec.remove_extra_whitespaces = not byte_fallback
    characters = set(
        "▁abcdeghinorst"
        if byte_fallback
        else "".join(piece.piece for piece in model.pieces[:3000])
    )
    selected_pieces = [
        piece
        for piece_id, piece in enumerate(model.pieces)
        if (piece_id < 3000 or piece.piece in characters)
        and (byte_fallback or piece.type != piece.BYTE)
    ]
    for piece in selected_pieces:
        piece.score = -rng.randint(1, 3) if piece.type == piece.NORMAL else 0
    unigram_model = ModelProto(
        pieces=selected_pieces,
        trainer_spec=model.trainer_spec,
        normalizer_spec=model.normalizer_spec,
    )
    path.write_bytes(unigram_model.SerializeToString())
    return load_vocabulary(str(path))


def generate_edge_case_texts():
    rng = random.Random(4)
    repeated_char_texts = [
        f"a{' ' * size}b{'-' * size}{'a' * size}" for size in range(36)
    ]
    random_texts = [
        "".join(rng.choices("aabnthe  .\r\n);é漢😀1", k=60)) for _ in range(100)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *repeated_char_texts,
        *random_texts,
        "<s> <unk> <0x41>",
        "mark▁inside",
        generate_text(rng, "th er on ing tion", 20_000),
    ]


@pytest.mark.parametrize("kind", ["bpe", "unigram", "unigram without bytes"])
def test_token_ids_decoded_text_and_counts_match_sentencepiece(
    spark, bpe, tmp_path, kind
):
    vocabulary = (
        bpe
        if kind == "bpe"
        else build_unigram_vocabulary(bpe, tmp_path / "model", kind == "unigram")
    )
    reference_tokenizer = SentencePieceProcessor(model_proto=vocabulary.model)
    texts = generate_edge_case_texts()
    encoded_df = encode(
        count_tokens(create_corpus(spark, texts), vocabulary), vocabulary, block_bytes=1
    )
    rows = collect_dicts(
        encoded_df.withColumn("decoded", decode("token_ids", vocabulary))
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        expected_ids = None if text is None else reference_tokenizer.encode(text)
        assert (row["token_ids"], row["n_tokens"]) == (
            expected_ids,
            len(expected_ids or []),
        ), text
        assert row["decoded"] == (text and reference_tokenizer.decode(expected_ids))


def test_oversized_words_are_split_losslessly(spark, bpe):
    texts = ["a" * 200 * MAX_WORD_BYTES, "té" * MAX_WORD_BYTES]
    rows = collect_dicts(
        encode(count_tokens(create_corpus(spark, texts), bpe), bpe, decoded=True)
    )
    assert sorted((row["doc_id"], row["text"]) for row in rows) == list(
        enumerate(texts)
    )
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in rows)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, bpe):
    schema = "doc_id long, text string, token_ids string, row int, n_tokens string, `a.b` int"
    docs_df = frame(
        spark,
        schema,
        [(None, "the", "stale", 1, "stale", 2)] * 2
        + [(1, None, None, None, None, None)],
    )
    encoded_df = encode(count_tokens(docs_df, bpe), bpe)
    assert encoded_df.columns == ["doc_id", "row", "a.b", "n_tokens", "token_ids"]
    assert collect_sorted_tuples(encoded_df) == [
        (None, 1, 2, 1, [bpe.ids[" the"]])
    ] * 2 + [(1, None, None, 0, None)]
    assert "Bucketed: true" in get_physical_plan(encoded_df)
    assert collect_sorted_tuples(encode(count_tokens(docs_df.limit(0), bpe), bpe)) == []


def test_decode_emits_placeholders_for_unknown_ids_and_invalid_utf8(spark, bpe):
    word_id = bpe.ids[" the"]
    invalid_byte_id = bpe.byte_ids[0xC3]
    ids_df = frame(
        spark,
        "ids array<int>",
        [([1, word_id, 2],), ([word_id, -1, 10**6],), ([word_id, invalid_byte_id],)],
    )
    assert collect_sorted_tuples(ids_df.select(decode("ids", bpe).alias("text"))) == [
        ("the",),
        ("the ⁇  ⁇ ",),
        ("the\ufffd",),
    ]


def test_queries_match_sentencepiece_for_all_documents(spark, data_root, bpe):
    data_dir = f"{data_root}/sf0.001"
    reference_tokenizer = SentencePieceProcessor(model_proto=bpe.model)
    expected = sorted(
        (row["doc_id"], reference_tokenizer.encode(row["text"]))
        for row in read_table_rows(data_dir, "documents")
    )
    assert collect_sorted_tuples(
        queries.encoded_documents(spark, data_dir),
        "doc_id",
        "token_ids",
        "n_tokens",
        "round_trip",
    ) == [(doc_id, token_ids, len(token_ids), True) for doc_id, token_ids in expected]
    assert collect_sorted_tuples(
        queries.document_token_counts(spark, data_dir), "doc_id", "n_tokens"
    ) == [(doc_id, len(token_ids)) for doc_id, token_ids in expected]
