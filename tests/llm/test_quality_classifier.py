import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from macrofund.llm import queries
from macrofund.llm.boosting import fit_boosted_trees
from macrofund.llm.quality_classifier import (
    filter_by_quality_score,
    score_quality,
    extract_text_features,
    train_quality,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_token_ids_df,
    get_executed_plan,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
# Every third text is a synthetic low-quality example.
TEXTS = [random_text(n, 30 + n) for n in range(90)]
TEXTS[::3] = [text.replace(" ", "!! ").upper() for text in TEXTS[::3]]


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (500, 0),
    ]
    return spark.createDataFrame(rows, LABELS_SCHEMA).coalesce(1)


@pytest.fixture(scope="module")
def forest(spark, labels):
    return train_quality(
        with_conflicting_columns(
            make_documents_df(spark, TEXTS), "quality label id row"
        ),
        labels,
    )


def test_boosted_trees_learn_interaction_and_match_row_by_row_traversal():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 2] > -0.3)).astype(int)
    model = fit_boosted_trees(features[:5000], labels[:5000])
    scores = model.probabilities(features[5000:])
    assert np.mean((scores > 0.5) == labels[5000:]) > 0.98
    for row, score in zip(features[5000:5020], scores):
        margin = model.bias
        for split_features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(split_features):
                node = 2 * node + (
                    2 if row[split_features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(split_features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a a", "a b a b", "b"]
    unbatched_features = np.vstack(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert (
        np.isfinite(unbatched_features).all()
        and (extract_text_features(pa.array(texts)) == unbatched_features).all()
    )


def test_classifies_held_out_sample_documents_without_label_leakage(
    spark, sample, tmp_path
):
    result_df = queries.quality_scores(spark, sample)
    assert get_executed_plan(result_df).count(
        "quality_score("
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    predictions = {row.doc_id: row for row in result_df.collect()}
    labels = read_sample_rows(sample, "labels")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [row for row in labels if predictions[row["doc_id"]].held_out]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row["quality"] for row in held_out]
        )
        >= 0.97
    )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), predictions.values())


def test_scores_edge_case_texts_and_does_not_truncate_long_text(spark, forest):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(0, 2000)} {random_text(1, 200_000).replace(' ', '!! ').upper()}",
    ]
    predictions = (
        score_quality(make_documents_df(spark, texts), forest)
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    assert (
        predictions[0].score == predictions[1].score and predictions[-1].predicted == 0
    )


def test_handles_ties_duplicate_rows_null_ids_and_conflicting_columns(spark, forest):
    rows = [(None, TEXTS[1]), (1, TEXTS[1]), (1, TEXTS[1]), (2, TEXTS[0])]
    docs_df = with_conflicting_columns(
        make_token_ids_df(spark, rows), "score predicted"
    )
    scored_df = score_quality(docs_df, forest)
    assert_same_rows(
        scored_df.select("doc_id", "predicted"), [(None, 1), (1, 1), (1, 1), (2, 0)]
    )
    threshold = scored_df.filter("doc_id = 1").first().score
    assert_same_rows(
        filter_by_quality_score(docs_df, forest, threshold),
        [(*row, *["decoy"] * 3) for row in rows[:3]],
    )


def test_training_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    spark, labels
):
    docs_df = make_documents_df(spark, TEXTS)
    baseline_model = train_quality(docs_df, labels, max_rows=20)
    repartitioned_model = train_quality(
        docs_df.union(docs_df).repartition(5), labels.union(labels), max_rows=20
    )
    assert (baseline_model.leaves == repartitioned_model.leaves).all()
    assert any(
        baseline_model.bias == pytest.approx(np.log((n + 1) / (21 - n)))
        for n in range(21)
    )


def test_model_trained_on_empty_input_accepts_all_documents(spark, labels):
    docs_df = make_documents_df(spark, ["a", None])
    model = train_quality(docs_df.limit(0), labels)
    assert_same_rows(
        score_quality(docs_df, model), [(0, "a", 0.5, 1), (1, None, 0.5, 1)]
    )
    assert score_quality(docs_df.limit(0), model).collect() == []
