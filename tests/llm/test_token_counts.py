import json
import random

import pytest
from tokenizers import pre_tokenizers

from forecourt.llm.corpus import tokenizer_file
from forecourt.llm.token_counts import (
    DEFAULT_TOKENIZER,
    Vocabulary,
    count_tokens,
    token_counts,
)
from tests.llm.brute_force import reference_token_counts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    read_table_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_file(DEFAULT_TOKENIZER))


def collect_token_counts(spark, texts, vocabulary):
    counts_df = count_tokens(documents(spark, enumerate(texts)), vocabulary)
    return [
        count for _, count in sorted(counts_df.select("doc_id", "n_tokens").collect())
    ]


def test_counts_match_reference_on_edge_case_and_random_texts(spark, vocabulary):
    rng = random.Random(1)
    fragments = [
        *"'''   \n\t\r\x0b\x1c\x85 stdmé1٣!_😀",
        "re",
        "ve",
        "ll",
        "the",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4000)
    ]
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x33000, 11)]
    unicode_texts = [
        " a".join(map(chr, code_points[start : start + 50]))
        for start in range(0, len(code_points), 50)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *unicode_texts]
    assert collect_token_counts(spark, texts, vocabulary) == reference_token_counts(
        texts
    )


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    with open(tokenizer_file(DEFAULT_TOKENIZER), encoding="utf-8") as file:
        spec = json.load(file)
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    spec["model"]["vocab"] = {token: token_id for token_id, token in enumerate(tokens)}
    spec["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    spec["added_tokens"] = []
    path = tmp_path / "tiny.json"
    path.write_text(json.dumps(spec))

    tiny_vocabulary = Vocabulary.load(str(path))
    assert {"ab", "bc", "abc"} & set(tiny_vocabulary.whole.to_pylist()) == {"ab", "bc"}
    texts = ["abc", "ab"]
    assert (
        collect_token_counts(spark, texts, tiny_vocabulary)
        == reference_token_counts(texts, str(path))
        == [2, 1]
    )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(tokenizer_file("word_bpe_49k.json"))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    counts_df = count_tokens(
        documents(spark, [(None, "a b"), (1, None), (1, None)]), vocabulary
    )
    assert sorted(row.n_tokens for row in counts_df.collect()) == [0, 0, 2]
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, vocabulary):
    # The input deliberately contains an invalid UTF-8 byte (0xFF).
    malformed_df = spark.sql("SELECT CAST(X'6F6B20FF6F6B' AS STRING) AS text")
    counts_df = count_tokens(malformed_df, vocabulary).select("n_tokens")
    assert list(counts_df.first()) == reference_token_counts(["ok \ufffdok"])


def test_query_matches_reference_without_shuffle(spark, data_dir):
    docs = read_table_rows(data_dir, "documents")
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 1024)
        for doc, count in zip(docs, reference_token_counts(doc["text"] for doc in docs))
    ]
    result_df = token_counts(spark, data_dir)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert "Exchange" not in get_physical_plan(result_df)
