import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from macrofund.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_token_ids_df,
    random_text,
    with_conflicting_columns,
)

FOOTER = "all rights reserved by the made up publisher"


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    """Write a synthetic corpus: 40 clean documents, then low-quality, short and duplicate ones."""
    texts = [f"{random_text(n, 60 + 20 * n)}\n{FOOTER}" for n in range(40)]
    texts += [random_text(-n, 80).replace(" ", "?! ") for n in range(1, 21)]
    texts += [
        random_text("short", 10),
        texts[3],
        replace_random_words(texts[20], 0, 2),
        random_text(5, 160),
    ]
    folder = tmp_path_factory.mktemp("corpus")
    ids = list(range(len(texts)))
    table = pa.table({"doc_id": ids, "text": texts, "n_chars": list(map(len, texts))})
    pq.write_table(table, folder / "documents.parquet")
    labels = pa.table({"doc_id": ids[:60], "quality": [1] * 40 + [0] * 20})
    pq.write_table(labels, folder / "labels.parquet")
    return str(folder)


def test_each_stage_removes_expected_content(spark, corpus, tmp_path):
    docs, dropped_ids = queries.read_table(spark, corpus, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes
        dropped_ids[name] = sorted(
            row.doc_id for row in input_df.join(docs, "doc_id", "anti").collect()
        )
    assert list(dropped_ids.values()) == [list(range(40, 60)), [60], [], [61, 62, 63]]
    for row in docs.collect():
        assert row.text == random_text(
            row.doc_id, 60 + 20 * row.doc_id
        ) and row.n_chars == len(row.text)


def test_output_sequences_decode_to_clean_documents(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([corpus, str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences"))
    rows = bpe.decode(
        sequences, queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    ).collect()
    assert {doc_id for row in rows for doc_id in row.doc_ids} == set(range(40))
    # The end-of-document token ID decodes to "#" in this vocabulary.
    expected = "".join(f"{random_text(n, 60 + 20 * n)}#" for n in range(40))
    assert sorted("".join(row.text for row in rows)) == sorted(expected)
    assert all(len(row.ids) <= 4 * 1024 for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus, name, stage
):
    clean_text = random_text("clean", 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(0, 50)),
        (99, clean_text),
        (99, clean_text),
    ]
    docs = make_token_ids_df(spark, rows).selectExpr(
        "*", "CAST(NULL AS long) AS n_chars"
    )
    docs = with_conflicting_columns(
        docs, "score kept failures n_lines row id ids length offset"
    )
    result = stage(spark, docs, corpus)
    assert name == "packing" or result.dtypes == docs.dtypes
    assert {None, 99} <= {row.doc_id for row in result.collect()}
    assert stage(spark, docs.limit(0), corpus).collect() == []
