"""URL allow and block rules, applied using Bloom filter cascades.

A URL's candidate keys combine each domain suffix of its host with each path prefix whose length
matches some rule's path. One cascade is built over the candidate keys of all URLs and identifies
exactly which keys are rules. A second identifies the block rules. Pages are evaluated without a
join, so skewed hosts do not affect performance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    left,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
    when,
)

from macrofund.llm.bloom import MAX_BYTES, build_cascade
from macrofund.llm.columns import ascii_lower, let, null_to_empty

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = ALLOW,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`.

    `rules` must have `host`, `path` and `verdict`. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest match wins, with ties going to the longer
    host. A rule listed with both verdicts blocks. Rules without a host are ignored, and rules
    without a path match every path. If none match, `rule` is null and the verdict is `default`.

    The host is parsed after the first `://` and ASCII-lowercased. A null URL, or one without
    `://`, has an empty host and path. All input rows and columns are preserved, including
    duplicate rows. Existing columns with any of the four output names are overwritten.
    """
    rules = rules.filter(col("host") != "").select(
        ascii_lower(col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    is_valid = col("verdict").isin(ALLOW, BLOCK) & col("path").rlike("^(/|$)")
    max_depth, path_lengths, all_valid = rules.select(
        coalesce(F.max(size(split("host", r"\."))), lit(1)),
        collect_set(F.length("path")),
        bool_and(is_valid.eqNullSafe(True) & ~col("host").contains("/")),
    ).first()
    if all_valid is False:
        raise ValueError(
            f"A rule needs a bare host, a path from /, and {ALLOW} or {BLOCK}."
        )

    host = ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))
    path = regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)
    keys = _candidate_rule_keys(host, path, max_depth, path_lengths)
    rules = rules.withColumn("key", concat("host", "path"))
    rule_filter = build_cascade(
        rules, pages.select(explode(keys).alias("key")), max_bytes
    )
    blocklist = build_cascade(rules.filter(col("verdict") == BLOCK), rules, max_bytes)

    def keep_longest_match(best: Column, key: Column) -> Column:
        is_at_least_as_long = F.length(key) >= F.length(null_to_empty(best))
        return when(is_at_least_as_long & rule_filter.holds(key), key).otherwise(best)

    rule = col("rule")
    verdict = (
        when(rule.isNull(), default).when(blocklist.holds(rule), BLOCK).otherwise(ALLOW)
    )
    longest_match = aggregate(keys, lit(None).cast("string"), keep_longest_match)
    matched = pages.withColumns({"host": host, "path": path, "rule": longest_match})
    return matched.withColumn("verdict", verdict)


def _candidate_rule_keys(
    host: Column, path: Column, max_depth: int, path_lengths: list[int]
) -> Column:
    """Return the rule keys that could match a URL, shortest domain first."""

    def domain_suffixes(labels: Column) -> Column:
        counts = sequence(lit(1), least(size(labels), lit(max_depth)))
        return transform(
            counts, lambda count: array_join(F.slice(labels, -count, count), ".")
        )

    def path_prefixes(full_path: Column) -> Column:
        lengths = lit(sorted(path_lengths)).cast("array<int>")
        valid_lengths = F.filter(lengths, lambda length: length <= F.length(full_path))
        return transform(valid_lengths, lambda length: left(full_path, length))

    def build_keys(prefixes: Column) -> Column:
        def keys_for_domain(domain: Column) -> Column:
            return transform(prefixes, lambda prefix: concat(domain, prefix))

        return flatten(
            transform(let(split(host, r"\."), domain_suffixes), keys_for_domain)
        )

    return let(let(path, path_prefixes), build_keys)
