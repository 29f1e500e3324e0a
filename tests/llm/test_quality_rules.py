import random
from collections import Counter

from pyspark.sql.functions import col

from macrofund.llm import queries
from macrofund.llm.quality_rules import (
    POLICIES,
    RULES,
    QualityPolicy,
    compute_ablations,
    apply_policy,
    build_quality_metrics,
    filter_by_policy,
    rule_mask,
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
    split_words,
)

CLEAN_TEXT = random_text("clean", 60)
# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 19),
    "repeated_passages": f"{random_text(2, 30)} {random_text(2, 10)}",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": CLEAN_TEXT
    + "\nsame old line" * 3
    + "\n"
    + CLEAN_TEXT[::-1]
    + "\nsame old line" * 2,
    "shouting": CLEAN_TEXT.upper(),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "few_letters": random_text(3, 60, "0123456789"),
    "short_words": " ".join(a + b for a in "abcdef" for b in "ghijkl"),
    "long_words": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "short_lines": CLEAN_TEXT.replace(" ", "\n"),
    "bullet_lines": "\n".join(f"- {random_text(line, 9)}" for line in range(5)),
    "cut_off_lines": "\n".join(f"{random_text(line, 9)}..." for line in range(5)),
}


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=size)) for size in range(120)
    ]
    long_texts = [
        random_text(0, 100_000) + " " + random_text(0, 30_000),
        "x " * 100_000,
        "y" * 1_000_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *repetitive_texts,
        *long_texts,
        "a " * 8,
        "a " * 9,
    ]
    metrics_df = build_quality_metrics(make_documents_df(spark, texts))
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(metrics_df.select(metrics_df.columns[:6]), expected)


def test_each_rule_sets_its_own_bit(spark):
    metrics_df = build_quality_metrics(
        make_documents_df(spark, [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, None])
    )
    expected = [*(rule_mask([rule]) for rule in RULES), 0, rule_mask(["too_short"])]
    assert_same_rows(metrics_df.select("doc_id", "failures"), enumerate(expected))


def test_metric_exactly_at_threshold_passes(spark):
    passage = random_text("passage", 15)
    texts = [f"{passage} {random_text(size, size)} {passage}" for size in (70, 69)] + [
        random_text(0, 20)
    ]
    assert_same_rows(
        filter_by_policy(make_documents_df(spark, texts)).select("doc_id"), [(0,), (2,)]
    )


def test_policies_and_ablations_require_only_persisted_metrics(spark, tmp_path):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        LOW_QUALITY_TEXTS["symbols"].upper(),
        LOW_QUALITY_TEXTS["short_words"].replace(" ", "\n"),
    ]
    build_quality_metrics(make_documents_df(spark, texts)).write.parquet(
        str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    rows = metrics_df.collect()

    def passes_policy(policy: QualityPolicy, failure_mask: int) -> bool:
        minor_failures = (failure_mask & rule_mask(policy.minor)).bit_count()
        return (
            not failure_mask & rule_mask(policy.fatal)
            and minor_failures <= policy.tolerance
        )

    expected = []
    for policy in POLICIES:
        passing_rows = [row for row in rows if passes_policy(policy, row.failures)]
        assert apply_policy(metrics_df, policy).filter("kept").count() == len(
            passing_rows
        )
        for rule in RULES:
            recovered_rows = [
                r
                for r in rows
                if r not in passing_rows
                and passes_policy(policy, r.failures & ~rule_mask([rule]))
            ]
            failed_count = sum(bool(row.failures & rule_mask([rule])) for row in rows)
            recovered_word_count = sum(row.n_words for row in recovered_rows)
            expected.append(
                (
                    policy.version,
                    rule,
                    failed_count,
                    len(passing_rows),
                    len(recovered_rows),
                    recovered_word_count,
                )
            )
    ablations_df = compute_ablations(metrics_df)
    assert_same_rows(ablations_df.select(ablations_df.columns[:6]), expected)
    assert [row[3] for row in expected[:: len(RULES)]] == [13, 7, 6]
    uppercase_ablation = ablations_df.filter("rule = 'shouting'").first()
    assert uppercase_ablation[-2:] == (
        rule_mask(["shouting"]),
        rule_mask(["shouting", "symbols"]),
    )


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = make_token_ids_df(
        spark, [(None, CLEAN_TEXT), (1, CLEAN_TEXT), (1, CLEAN_TEXT), (2, None)]
    )
    docs_df = with_conflicting_columns(docs_df, "n_words failures kept")
    result_df = apply_policy(build_quality_metrics(docs_df)).select("doc_id", "kept")
    assert_same_rows(result_df, [(None, True), (1, True), (1, True), (2, False)])
    assert_same_rows(
        filter_by_policy(docs_df), docs_df.filter(col("text").isNotNull()).collect()
    )
    assert compute_ablations(build_quality_metrics(docs_df.limit(0))).collect() == []


def test_retains_clean_sample_documents_without_udfs_or_shuffles(spark, sample):
    result_df = queries.quality_ledger(spark, sample)
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    metrics_by_id = {row.doc_id: row for row in result_df.collect()}
    for row in read_sample_rows(sample, "documents"):
        expected = reference_metrics(row["text"])
        base_failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        assert metrics_by_id[row["doc_id"]][1:7] == (*expected, base_failed)
    labelled_rows = [
        (row["quality"], metrics_by_id[row["doc_id"]])
        for row in read_sample_rows(sample, "labels")
    ]
    confusion_matrix = Counter(
        (label, row.kept) for label, row in labelled_rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        <= 0.01 * confusion_matrix.total()
    )
    assert not any(row.kept and row.base_failed for row in metrics_by_id.values())
