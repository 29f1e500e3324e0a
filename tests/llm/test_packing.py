import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macrofund.llm import queries
from macrofund.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from macrofund.llm.packing_plan import plan_patterns
from tests.comparison import assert_same_rows
from tests.llm.corpus import read_sample_rows, with_conflicting_columns


def as_bytes(token_ids) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def sequence_lengths(rows, capacity: int) -> dict[int, int]:
    """Return each sequence's length, asserting that its chunks are contiguous and within capacity."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return lengths


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 6) | st.integers(0, 10**12)))
def test_plan_assigns_every_chunk_and_leaves_no_mergeable_sequences(counts):
    patterns = plan_patterns(counts, 40)
    assigned_counts = Counter()
    for lengths, copies in patterns:
        assert copies > 0 and sum(lengths) <= 40
        assigned_counts.update(
            {length: lengths.count(length) * copies for length in lengths}
        )
    assert assigned_counts == +Counter(counts)
    shortest_lengths = sorted(
        sum(p.lengths) for p in patterns for _ in range(min(p.copies, 2))
    )[:2]
    assert len(shortest_lengths) < 2 or sum(shortest_lengths) > 40


def test_exact_fit_patterns_outperform_best_fit_decreasing():
    # The classic worst case for best-fit decreasing, which needs 11/9 of the optimal sequence count.
    patterns = plan_patterns({51: 600, 27: 600, 26: 600, 23: 1200}, 100)
    assert sum(pattern.copies for pattern in patterns) == 900


def test_pattern_requires_enough_chunks_of_each_length():
    assert sorted(plan_patterns({4: 1, 3: 1}, 10)) == [((4, 3), 1)]
    assert sorted(plan_patterns({4: 2, 3: 2}, 10)) == [((4,), 1), ((4, 3, 3), 1)]


def test_splits_only_long_documents_with_remainder_in_first_chunk(spark):
    rows = [
        (0, None),
        (1, b""),
        (2, as_bytes([5, 6, 7])),
        (None, as_bytes(range(10, 18))),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, ids binary"), "piece end length"
    )
    assert_same_rows(
        chunk_documents(docs_df, 4, end_id=2),
        [
            (0, 0, 0, 1, as_bytes([2])),
            (1, 0, 0, 1, as_bytes([2])),
            (2, 0, 0, 4, as_bytes([5, 6, 7, 2])),
            (None, 0, 0, 1, as_bytes([10])),
            (None, 1, 1, 4, as_bytes([11, 12, 13, 14])),
            (None, 2, 5, 4, as_bytes([15, 16, 17, 2])),
        ],
    )


def test_sequences_contain_each_chunk_at_its_offset(spark):
    rows = [(n % 50, as_bytes([n % 50] * (n % 25))) for n in range(100)]
    rows.append((7, as_bytes(range(50_000))))
    chunks_df = chunk_documents(
        spark.createDataFrame(rows, "doc_id long, ids binary"), 16, end_id=99
    )
    packed_df = pack_chunks(chunks_df, 16)
    packed_rows = packed_df.collect()
    sequences = {s[0]: s for s in assemble_sequences(packed_df).collect()}
    lengths = sequence_lengths(packed_rows, 16)
    assert lengths == {
        sequence_id: len(row.ids) // 4 for sequence_id, row in sequences.items()
    }
    assert sum(lengths.values()) == sum(
        len(token_ids) // 4 + 1 for _, token_ids in rows
    )
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
    assert_same_rows(pack_chunks(chunks_df.repartition(3), 16), packed_rows)


def test_handles_conflicting_columns_and_empty_input_and_rejects_oversized_chunks(
    spark,
):
    chunks_df = spark.range(1, 5).selectExpr(
        "id AS length", "map(id, id) AS unhashable"
    )
    chunks_df = with_conflicting_columns(
        chunks_df, "row size rank shard offset sequence_id"
    )
    packed_df = pack_chunks(chunks_df, 5)
    assert packed_df.columns == chunks_df.columns
    assert sequence_lengths(packed_df.collect(), 5) == {0: 5, 1: 5}
    assert pack_chunks(chunks_df.limit(0), 5).collect() == []
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(chunks_df, 3)


def test_sample_packing_is_near_optimal(spark, sample):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    expected = []
    for row in read_sample_rows(sample, "documents"):
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            2,
        ]
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(end - 1024, 0)
            checksum = zlib.crc32(as_bytes(token_ids[start:end]))
            expected.append((row["doc_id"], chunk_index, start, end - start, checksum))
    rows = queries.packed_pieces(spark, sample).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lengths = sequence_lengths(rows, 1024)
    assert len(lengths) <= 1.003 * sum(lengths.values()) / 1024 + 1
