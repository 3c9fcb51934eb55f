"""Test the encoder and token files against the reference tokenizer."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from serieslake.llm.token_files import write_token_files
from serieslake.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.corpora import documents, sort_rows, generate_text, with_edge_case_rows
from tests.rows import collect_sorted_tuples

ROWS = with_edge_case_rows(
    [
        *(generate_text(n, 10 * n) for n in range(1, 60)),
        "It's <|endoftext|> 12,5!",
        generate_text(0, 100_000),
    ]
)


@pytest.fixture(scope="module")
def word_level():
    path = vocabulary_path("word_bpe_49k.json")
    return Tokenizer.from_file(path), Encoder(
        path, word_by_word=True, remembered_words=30
    )


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("TheA., ") | st.text("aΣ'ś \n\x1c İ1."), max_size=5)
)
def test_word_level_encoding_matches_tokenizer(word_level, texts):
    tokenizer, encoder = word_level
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.fixture(scope="module")
def byte_level():
    path = vocabulary_path("byte_bpe_50k.json")
    return Tokenizer.from_file(path), Encoder(path, remembered_words=30)


TEXT_FRAGMENTS = st.sampled_from(
    [*"as1.,' \n\t\x1c\x85\xa0\u2003\u3000àñ😀", "ll", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
        max_size=5,
    )
)
def test_byte_level_encoding_matches_tokenizer(byte_level, texts):
    tokenizer, encoder = byte_level
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(
    "added, parts",
    [
        (["New York"], {}),
        ([AddedToken("in", rstrip=True)], {}),
        ([], {"normalizer": normalizers.Strip()}),
        ([], {"pre_tokenizer": pre_tokenizers.ByteLevel(add_prefix_space=True)}),
    ],
)
def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding(
    tmp_path, added, parts
):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(added)
    for name, value in parts.items():
        setattr(tokenizer, name, value)
    path = str(tmp_path / "changed.json")
    text = "Snow in New York, again."
    tokenizer.save(path)
    assert Encoder(path).encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_files_store_all_rows_in_order_and_support_random_access(
    spark, tmp_path, name, by_word
):
    path = vocabulary_path(name)
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(path, by_word)
    files = write_token_files(
        documents(spark, ROWS), str(tmp_path), encoder, 1, shard_bytes=4000
    )
    rows = files.documents().orderBy("start").collect()

    assert sort_rows((row.doc_id, row.ids) for row in rows) == sort_rows(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in ROWS
    )
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in rows)

    tokens = [(row.doc_id, token) for row in rows for token in row.ids]
    positions_df = spark.range(-97, len(tokens) + 500, 97).toDF("position")
    assert files.manifest.count() > 8
    assert collect_sorted_tuples(files.tokens_at(positions_df)) == [
        (i, *tokens[i]) for i in range(0, len(tokens), 97)
    ]


def test_empty_table_writes_empty_output_and_rejects_overwrite(spark, tmp_path):
    encoder = Encoder(vocabulary_path("word_bpe_49k.json"))
    args = documents(spark, []), str(tmp_path), encoder, 1
    assert write_token_files(*args).documents().collect() == []
    with pytest.raises(FileExistsError, match="already exists"):
        write_token_files(*args)
