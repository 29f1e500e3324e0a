"""Test that corpus queries handle tables containing only IDs, nulls and conflicting columns."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq

from macrofund.llm import queries

TEXT = pa.string()
TABLES = {
    "documents": ("doc_id", {"text": TEXT, "lang": TEXT}),
    "labels": ("doc_id", {"quality": pa.int32()}),
    "pages": ("page_id", {"url": TEXT, "html": TEXT}),
    "embeddings": (
        "vec_id",
        {"embedding": pa.list_(pa.float32()), "label": pa.int32()},
    ),
}
CONFLICTING_COLUMNS = (
    "id ids text score held_out kept host path rule key row set n_chars length".split()
)
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
FIRST_ROWS = {
    queries.bpe_round_trip: (1, 0, EMPTY_SHA256, EMPTY_SHA256),
    queries.line_dedup: (1, 1, 0, EMPTY_SHA256),
    queries.article_texts: (1, None, "", 0),
    queries.quality_ledger: (1, 0, 0, 0, 0, 0, True, False),
    queries.near_duplicate_embeddings: (1, 0, 1, True),
    queries.packed_pieces: (1, 0, 0, 1),
    queries.similar_documents: (1, 0, 1),
    queries.document_languages: (1, False, "und", 0.0),
    queries.quality_scores: (1, False, 0.5, 1),
    queries.url_verdicts: (1, "", "", None, "allow"),
}


def test_null_inputs_return_one_default_row_per_id(spark, tmp_path):
    for table_name, (id_column, column_types) in TABLES.items():
        null_columns = {
            column: pa.nulls(3, dtype) for column, dtype in column_types.items()
        }
        table = pa.table(
            dict.fromkeys([id_column, *CONFLICTING_COLUMNS], [1, 2, 3]) | null_columns
        )
        pq.write_table(table, tmp_path / f"{table_name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: sorted(query(spark, str(tmp_path)).collect()), FIRST_ROWS
        )
    for expected, rows in zip(FIRST_ROWS.values(), results):
        assert [row[0] for row in rows] == [1, 2, 3] and rows[0][
            : len(expected)
        ] == expected
