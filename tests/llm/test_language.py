import math
from collections import Counter

import pytest

from macrofund.llm import language, queries
from macrofund.llm.language import identify_languages, train_language_model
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

TRAINING_SCHEMA = "text string, lang string"


def train_model(spark, rows):
    return train_language_model(
        spark.createDataFrame(rows, TRAINING_SCHEMA).coalesce(2)
    )


def test_identifies_languages_of_held_out_sample_documents(spark, sample):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample, "documents")
    }
    result_df = queries.document_languages(spark, sample)
    assert get_executed_plan(result_df).count(
        "identify("
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    rows = result_df.collect()
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_langs) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) >= 0.97 * len(is_correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_scores_match_naive_bayes_without_hashing(spark):
    rows = [("abab cab", "x"), ("Abc", "x"), ("cbc ÄB", "y")]

    def extract_ngrams(text: str) -> list[str]:
        text = f" {text.lower()} "
        return [text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)]

    counts = {"x": Counter(), "y": Counter()}
    for text, lang in rows:
        counts[lang].update(extract_ngrams(text))

    def smoothed_likelihood(ngram: str, lang: str) -> float:
        return (counts[lang][ngram] + 0.1) / (counts[lang].total() + 0.1 * 2**17)

    expected = []
    for text in ("ab", "cb", "äb c", "zzz"):
        known_ngrams = [
            ngram
            for ngram in extract_ngrams(text)
            if ngram in counts["x"] + counts["y"]
        ]
        odds = {
            lang: prior
            * math.prod(smoothed_likelihood(ngram, lang) for ngram in known_ngrams)
            for lang, prior in (("x", 2), ("y", 1))
        }
        expected.append(
            (max(odds, key=odds.get), max(odds.values()) / sum(odds.values()))
        )
    result_df = identify_languages(
        make_documents_df(spark, ["ab", "cb", "äb c", "zzz"]), train_model(spark, rows)
    )
    for row in result_df.collect():
        lang, score = expected[row.doc_id]
        assert row.lang_pred == lang and row.score == pytest.approx(score, rel=1e-4)


def test_handles_edge_case_texts_and_does_not_truncate_long_text(spark):
    rows = [(random_text(0, 200), "latin"), (random_text(1, 200, "αβγδεζ"), "greek")]
    model = train_model(spark, [*rows, (None, "no"), ("a", None)])
    assert model.languages == ("greek", "latin")
    texts = [
        *EDGE_CASE_TEXTS,
        "123 ² ½ _",
        f"{random_text(2, 50_000)} {random_text(3, 200_000, 'αβγδεζ')}",
    ]
    predictions = sorted(
        identify_languages(make_documents_df(spark, texts), model).collect()
    )
    for doc_id, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (predictions[doc_id].lang_pred != "und")
            == (predictions[doc_id].score >= 0.5)
            == has_letter
        )
    assert predictions[len(texts) - 1].lang_pred == "greek"


def test_handles_ties_duplicate_rows_null_ids_and_conflicting_columns(spark):
    model = train_model(spark, [("same", "b"), ("same", "a")])
    docs_df = with_conflicting_columns(
        make_token_ids_df(spark, [(None, "same"), (1, "x"), (1, "x")]),
        "score lang_pred lang",
    )
    result_df = identify_languages(docs_df, model)
    assert result_df.columns == docs_df.columns
    expected = [(None, "a", 0.5), (1, "a", 0.5), (1, "a", 0.5)]
    assert_same_rows(result_df.select("doc_id", "lang_pred", "score"), expected)


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_model(spark, [])
    assert_same_rows(
        identify_languages(make_documents_df(spark, ["a"]), model),
        [(0, "a", "und", 0.0)],
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train_model(spark, [("a", str(i)) for i in range(language.MAX_LANGUAGES + 1)])
