import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from forecourt.llm.corpus import tokenizer_file
from forecourt.llm.pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_pieces,
    encode_pieces,
    piece_encodings,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    read_table_rows,
)


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, tokenizer_file(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(DEFAULT_MODEL))


def encode_texts(spark, texts, codec):
    encoded_df = encode_pieces(documents(spark, enumerate(texts)), codec)
    return [
        encoding
        for _, encoding in sorted(encoded_df.select("doc_id", "encoding").collect())
    ]


def write_model_file(folder, scores, model_type):
    """Write a synthetic SentencePiece model as raw protobuf fields and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(text, score, 1) for text, score in scores.items()),
    ]
    path = folder / "made_up.model"
    path.write_bytes(b"".join(pieces) + encode_field(2, bytes([24, model_type])))
    return str(path)


def test_bpe_ids_match_sentencepiece(spark, codec, library):
    rng = random.Random(2)
    fragments = [*"aaeeinrst    \n.=-1é😀ꙮ▁", "the", "ing", "======", "        "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    concatenated_pieces = [
        "".join(library.id_to_piece(rng.sample(range(259, 32_000), 4)))
        for _ in range(3000)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *concatenated_pieces]
    encodings = encode_texts(spark, texts, codec)
    assert [encoding.piece_ids for encoding in encodings] == [
        library.encode(text or "") for text in texts
    ]
    assert [encoding.round_trips for encoding in encodings] == [
        "▁" not in (text or "") for text in texts
    ]


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_models_with_arbitrary_scores_and_unknown_characters(
    spark, tmp_path, model_type
):
    rng = random.Random(3)
    multichar_pieces = (
        "".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    pieces = {*"abc▁", "▁a", *multichar_pieces}
    path = write_model_file(
        tmp_path, {text: -rng.uniform(1, 9) for text in sorted(pieces)}, model_type
    )
    processor = SentencePieceProcessor(model_file=path)
    texts = [
        "".join(rng.choices("aaabbbccc xy", k=rng.randint(1, 30))) for _ in range(1500)
    ]
    actual = [
        encoding.piece_ids
        for encoding in encode_texts(spark, texts, PieceCodec(spark, path))
    ]
    # Ignore order for unigram models, where permutations of the same pieces have equal scores.
    normalize = sorted if model_type == 1 else list
    assert list(map(normalize, actual)) == [
        normalize(processor.encode(text)) for text in texts
    ]


def test_rejects_word_models(spark, tmp_path):
    with pytest.raises(ValueError, match="unigram or BPE"):
        PieceCodec(spark, write_model_file(tmp_path, {"a": -1}, 3))


def test_decoding_matches_sentencepiece_on_arbitrary_ids(spark, codec, library):
    rng = random.Random(4)
    id_lists = [rng.choices(range(420), k=rng.randint(0, 8)) for _ in range(2000)]
    invalid_id_lists = [None, [None], [-1, 32_000]]
    input_df = spark.createDataFrame(
        enumerate([*id_lists, *invalid_id_lists]), "n long, piece_ids array<int>"
    )
    texts = [
        text
        for _, text in sorted(
            decode_pieces(input_df, codec).select("n", "text").collect()
        )
    ]
    assert texts == [library.decode(ids) for ids in [*id_lists, [], [0], [0, 0]]]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, codec):
    encoded_df = encode_pieces(
        documents(spark, [(None, "a"), (1, None), (1, None)]), codec
    )
    assert sorted(len(row.encoding.piece_ids) for row in encoded_df.collect()) == [
        0,
        0,
        1,
    ]
    assert encode_pieces(documents(spark, []), codec).collect() == []


def test_query_matches_sentencepiece_without_shuffle(spark, data_dir, library):
    result_df = piece_encodings(spark, data_dir)
    piece_ids_by_doc = {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in read_table_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(piece_ids), piece_ids, True)
        for doc_id, piece_ids in sorted(piece_ids_by_doc.items())
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
    assert "Exchange" not in get_physical_plan(result_df)
