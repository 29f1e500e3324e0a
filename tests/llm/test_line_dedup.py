from macrofund.llm import queries
from macrofund.llm.line_dedup import drop_common_lines
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    make_token_ids_df,
    with_conflicting_columns,
)


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(queries.line_dedup(spark, sample), sample, "line_dedup")


def test_dedup_ignores_ascii_case_and_padding_and_uses_document_frequency(spark):
    texts = [
        "Menu\nfirst\n\ntwice\ntwice\ntwice\nÉté",
        " \tMENU\r\n\ntwice\nété",
        "menu\x0b\n\nÉTÉ\nmenu\xa0\nmenu",
        "menu",
    ]
    assert_same_rows(
        drop_common_lines(make_documents_df(spark, texts), min_documents=3),
        [
            (0, "first\n\ntwice\ntwice\ntwice\nÉté", 7, 1),
            (1, "\ntwice\nété", 4, 1),
            (2, "\nÉTÉ\nmenu\xa0", 5, 2),
            (3, "", 1, 1),
        ],
    )


def test_edge_case_texts_are_unchanged(spark):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [(i, text, text.count("\n") + 1, 0) for i, text in enumerate(texts)]
    assert_same_rows(
        drop_common_lines(make_documents_df(spark, EDGE_CASE_TEXTS), min_documents=2),
        expected,
    )


def test_duplicate_rows_count_once_and_null_id_counts_as_a_document(spark):
    rows = [(1, "solo\nboth"), (1, "solo\nboth"), (None, "both\nmine"), (None, "other")]
    assert_same_rows(
        drop_common_lines(
            make_token_ids_df(spark, rows), min_documents=2, with_counts=False
        ),
        [(1, "solo"), (1, "solo"), (None, "mine"), (None, "other")],
    )


def test_preserves_line_order_in_long_text(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    docs_df = make_documents_df(spark, ["\nshared\n".join(unique_lines), "shared\nx"])
    assert_same_rows(
        drop_common_lines(docs_df, min_documents=2, min_length=2),
        [(0, "\n".join(unique_lines), 199_999, 99_999), (1, "x", 2, 1)],
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["a\nb", "a"]), "row doc line key positions n_lines"
    )
    cleaned_df = drop_common_lines(docs_df, min_documents=2)
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    expected = [("b", "decoy", 2), ("", "decoy", 1)]
    assert_same_rows(cleaned_df.select("text", "row", "n_lines"), expected)
    assert drop_common_lines(docs_df.limit(0)).collect() == []
