import hashlib
import json
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from macrofund.llm import bpe, queries
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_token_ids_df,
    get_executed_plan,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

SPECIAL_TOKEN_TEXTS = [
    "a <|endoftext|> b<|endoftext|><|startoftext|>c",
    "<|ENDOFTEXT|> <|endoftext",
]
LONG_TEXTS = ["a" * 100_001, "ab" * 30_000, " " * 20_000]
LONG_TEXTS += [random_text(0, 2000).replace(" ", ""), random_text(1, 200_000)]
TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\u3000\u2003\x85\x1caAeÉ'sß1.,é\u0301語",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(
    scope="module", params=[queries.WORD_TOKENIZER, queries.PACKING_TOKENIZER]
)
def file(request) -> str:
    return queries.get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(file) -> Tokenizer:
    return Tokenizer.from_file(file)


@pytest.fixture(scope="module")
def encoder(file) -> bpe.Encoder:
    return bpe.Encoder(file)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_batch_encoding_matches_reference(encoder, library, texts):
    expected = [as_bytes(reference_token_ids(library, text)) for text in texts]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


def test_encoding_matches_reference_across_unicode_range(encoder, library):
    code_points = [*range(0xD800), *range(0xE000, 0x110000, 97)]
    text = " ".join(f"{char}a{char}{char}, b{char}." for char in map(chr, code_points))
    assert encoder(pa.array([text])).to_pylist() == [
        as_bytes(reference_token_ids(library, text))
    ]


def test_round_trip_matches_reference_for_edge_case_and_long_texts(
    spark, file, library
):
    texts = [*EDGE_CASE_TEXTS, *SPECIAL_TOKEN_TEXTS, *LONG_TEXTS]
    decoded_df = bpe.decode(bpe.encode(make_documents_df(spark, texts), file), file)
    actual = to_tuples(
        decoded_df.select(
            "doc_id", bpe.unpack_token_ids("ids"), bpe.count_token_ids("ids"), "text"
        )
    )
    assert len(actual) == len(texts)
    for doc_id, ids, count, text in actual:
        assert ids == reference_token_ids(library, texts[doc_id]) and count == len(ids)
        assert text == library.decode(ids, skip_special_tokens=False)
        assert library.normalizer or text == (texts[doc_id] or "")


def test_decode_matches_reference_for_null_unknown_and_partial_utf8_ids(
    spark, file, library
):
    id_lists = [[], [127, 300, 999_999, 128], [49_407, 50_256]]
    df = spark.createDataFrame(
        [(None,), *((as_bytes(ids),) for ids in id_lists)], "ids binary"
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in [[], *id_lists]
    ]
    assert [row.text for row in bpe.decode(df.coalesce(1), file).collect()] == expected


def test_preserves_all_rows_and_columns(spark, file, library):
    input_rows = [(None, "a b"), (1, "c"), (1, "c")]
    df = with_conflicting_columns(make_token_ids_df(spark, input_rows), "ids runs")
    encoded_df = bpe.encode(df, file)
    assert encoded_df.columns == df.columns
    expected = [
        (doc_id, as_bytes(reference_token_ids(library, text)))
        for doc_id, text in input_rows
    ]
    assert_same_rows(encoded_df.select("doc_id", "ids"), expected)
    assert_same_rows(bpe.round_trip(df, file), to_tuples(bpe.decode(encoded_df, file)))
    assert bpe.decode(bpe.encode(df.limit(0), file), file).collect() == []


def test_replaces_invalid_utf8_bytes(spark, file, library):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    df = spark.range(1).select(lit(b"ab \xff cd").cast("string").alias("text"))
    ids = bpe.encode(df, file).select("ids").first().ids
    assert ids == as_bytes(reference_token_ids(library, "ab \ufffd cd"))


def test_rejects_position_dependent_tokenizers(tmp_path):
    spec = json.loads(
        Path(queries.get_tokenizer_path(queries.PACKING_TOKENIZER)).read_bytes()
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="independently"):
        bpe.Encoder(str(tmp_path / "changed.json"))


def test_sample_is_encoded_once_and_matches_reference(spark, sample):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for row in read_sample_rows(sample, "documents"):
        ids = reference_token_ids(tokenizer, row["text"])
        parts = as_bytes(ids), tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (row["doc_id"], len(ids), *(hashlib.sha256(p).hexdigest() for p in parts))
        )
    result = queries.bpe_round_trip(spark, sample)
    assert get_executed_plan(result).count(
        "encode("
    ) == 1 and "Exchange" not in get_executed_plan(result)
    assert_same_rows(result, expected)
