"""Rule-based quality filtering backed by a table of text metrics and failure bitmasks.

Scanning the text is expensive, so `build_quality_metrics` computes all metrics and evaluates all
rules in one pass. Policies and ablations use the resulting bitmasks, so they can run on a stored
metrics table without the corpus. Only built-in expressions are used, and text is never shuffled.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    lit,
    ltrim,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from macrofund.llm.columns import let, null_to_empty

WINDOW_WORDS = 8

# Failure condition for each rule. Append only: a rule's position is its bit in stored bitmasks.
RULES: dict[str, Callable[[Column | DataFrame], Column]] = {
    "too_short": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 20 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "shouting": lambda m: 100 * m["n_capitals"] > 50 * m["n_letters"],
    "stuttering": lambda m: 100 * m["n_stutters"] > 25 * m["n_words"],
    "few_letters": lambda m: 100 * m["n_letters"] < 50 * m["word_chars"],
    "short_words": lambda m: m["word_chars"] < 3 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 12 * m["n_words"],
    "short_lines": lambda m: m["n_words"] < 3 * m["n_lines"],
    "bullet_lines": lambda m: 100 * m["n_bullet_lines"] > 90 * m["n_lines"],
    "cut_off_lines": lambda m: 100 * m["n_ellipsis_lines"] > 30 * m["n_lines"],
}
BASE_RULES = ("too_short", "repeated_passages")
_JUNK_RULES = ("symbols", "repeated_lines", "shouting", "stuttering", "few_letters")
_STYLE_RULES = (
    "short_words",
    "long_words",
    "short_lines",
    "bullet_lines",
    "cut_off_lines",
)


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    bits = {rule: 1 << position for position, rule in enumerate(RULES)}
    return sum(bits[rule] for rule in set(rules))


def fails_any(failures: Column, rules: Iterable[str]) -> Column:
    """Return whether the failure bitmask includes any of the given rules."""
    return failures.bitwiseAND(rule_mask(rules)) != 0


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any `fatal` rule or more than `tolerance` `minor` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        minor_failures = bit_count(failures.bitwiseAND(rule_mask(self.minor)))
        return ~fails_any(failures, self.fatal) & (minor_failures <= self.tolerance)


POLICIES = (
    QualityPolicy(1, BASE_RULES),
    QualityPolicy(2, BASE_RULES + _JUNK_RULES),
    QualityPolicy(3, BASE_RULES + _JUNK_RULES, _STYLE_RULES, tolerance=1),
)
CURRENT_POLICY = POLICIES[-1]


def build_quality_metrics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, text metrics and `failures` bitmask for each input row.

    Words are split on ASCII whitespace, and blank lines are not counted. Null or empty text has
    all-zero metrics and fails only `too_short`. Null ids and duplicate rows get no special
    handling. Other columns are ignored.
    """
    metrics = docs.select(
        id_col, inline(array(_compute_text_metrics(null_to_empty(text_col))))
    )
    return metrics.withColumn("failures", _failure_bits(metrics))


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag and `policy_version` to the metrics table."""
    return metrics.withColumns(
        {"kept": policy.keeps(col("failures")), "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Use when no metrics table is stored."""
    return docs.filter(
        let(
            let(_compute_text_metrics(null_to_empty(text_col)), _failure_bits),
            policy.keeps,
        )
    )


def compute_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy. Empty input returns no rows.

    `n_failed` counts documents that fail the rule, and `n_kept` those that pass the policy.
    `n_regained` and `words_regained` count the extra documents and words kept without the rule.
    `always_with` and `ever_with` are the AND and OR of the failing documents' bitmasks, or null if
    no document fails the rule.
    """
    counts_by_mask = metrics.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failures = col("failures")
    cases = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            fails_any(failures, [rule]).alias("failed"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~rule_mask([rule]))).alias("kept_without"),
        )
        for policy in policies
        for rule in RULES
    ]
    return (
        counts_by_mask.select("*", inline(array(*cases)))
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(if(failed, documents, 0))").alias("n_failed"),
            expr("sum(if(kept, documents, 0))").alias("n_kept"),
            expr("sum(if(kept_without AND NOT kept, documents, 0))").alias(
                "n_regained"
            ),
            expr("sum(if(kept_without AND NOT kept, words, 0))").alias(
                "words_regained"
            ),
            bit_and(when(col("failed"), failures)).alias("always_with"),
            bit_or(when(col("failed"), failures)).alias("ever_with"),
        )
    )


def _failure_bits(metrics: Column | DataFrame) -> Column:
    bits = (
        fails(metrics).cast("long") * rule_mask([rule]) for rule, fails in RULES.items()
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": _count_chars(text, "#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_letters": _count_chars(text, r"\p{L}\p{M}"),
            "n_capitals": _count_chars(text, r"\p{Lu}"),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_bullet_lines": size(F.filter(lines, _has_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = array_remove(split(text, r"\s+"), "")
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_chars(text: Column, character_class: str) -> Column:
    return F.length(regexp_replace(text, f"[^{character_class}]+", ""))


def _has_bullet(line: Column) -> Column:
    return F.left(ltrim(line), lit(2)).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by any `WINDOW_WORDS`-word n-gram that repeats within the text."""

    def find_repeated_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                [get(ordered, i + offset)["hash"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_repeated(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        # Most texts have no repeats, and a hash set detects that faster than a sort.
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        starts = let(sort_array(windows), find_repeated_starts)
        return when(has_duplicates, let(starts, count_covered_words)).otherwise(0)

    positions = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    window_hashes = transform(
        positions, lambda i: xxhash64(F.slice(words, i, WINDOW_WORDS))
    )
    return when(
        size(words) > WINDOW_WORDS, let(window_hashes, count_repeated)
    ).otherwise(0)
