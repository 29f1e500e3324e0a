"""Entity resolution for fund managers, whose names are free text in the registry."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    max_by,
    min_by,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    upper,
    when,
)

from macrofund.operators.components import connected_components
from macrofund.storage.scratch import materialize

# Maximum relative edit distance for two core names (stop words removed) to match within a tax id.
MAX_EDIT_DISTANCE_RATIO = 0.2
# For core names shorter than this, a one-letter change indicates a different name, not a typo.
MIN_FUZZY_MATCH_LENGTH = 5

# Legal-form suffixes and industry stop words.
_LEGAL_FORMS = (
    "LTDA",
    "LTD",
    "LIMITADA",
    "S A",
    "SA",
    "S S",
    "EIRELI",
    "ME",
    "EPP",
    "INC",
    "LLC",
)
_COMMON_WORDS = (
    "ADMINISTRACAO ADMINISTRADORA ASSET ATIVOS CAPITAL CIA DA DE DO DTVM E GESTAO GESTORA"
    " INVESTIMENTO INVESTIMENTOS MANAGEMENT PATRIMONIO RECURSOS"
).split()
_NUMBER_PATTERN = r"[0-9]+|\b[IVX]+\b"

_WILDCARD_ID = "*"

# Translation table from accented Latin letters to their base letters.
_ACCENTED = "".join(filter(unicodedata.decomposition, map(chr, range(0xC0, 0x180))))
_UNACCENTED = "".join(unicodedata.normalize("NFKD", letter)[0] for letter in _ACCENTED)


def find_management_families(registry: DataFrame) -> DataFrame:
    """Group funds into families: connected components over shared manager ids and directors.

    The graph is built on managers and directors, not funds, so a manager of many funds is one node.
    """

    def make_node_id(kind: str, column: str) -> Column:
        return concat(lit(f"{kind}:"), nullif(column, lit("")))

    manager = make_node_id("manager", "cpf_cnpj_gestor")
    director = make_node_id("person", "diretor")
    edges = registry.select(manager.alias("manager"), director.alias("director"))
    fallback_node = concat(lit("fund:"), "cnpj_fundo")
    funds = registry.select(
        "cnpj_fundo", coalesce(manager, director, fallback_node).alias("node")
    )
    nodes = (
        funds.groupBy("node")
        .agg(F.min("cnpj_fundo").alias("first_fund"), count("*").alias("funds"))
        .join(connected_components(edges, "manager", "director"), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    families = nodes.groupBy("root").agg(
        F.min("first_fund").alias("group_id"),
        F.sum("funds").alias("group_funds"),
        count_if(col("node").startswith("manager:")).alias("group_managers"),
    )
    node_families = materialize(
        nodes.join(materialize(families, "families"), "root"), "nodes"
    )
    return funds.join(node_families, "node").select(
        "cnpj_fundo", "group_id", "group_funds", "group_managers"
    )


def normalize_words(name: Column) -> Column:
    """Uppercase a name, strip accents and collapse punctuation and whitespace to single spaces."""
    uppercased = regexp_replace(
        translate(upper(name), _ACCENTED, _UNACCENTED), r"\p{M}+", ""
    )
    return trim(regexp_replace(uppercased, r"[^\p{L}\p{N}]+", " "))


def normalize_name(name: Column) -> Column:
    """Uppercase a name and strip accents, punctuation and whitespace."""
    return replace(normalize_words(name), lit(" "))


def match_manager_names(registry: DataFrame) -> DataFrame:
    """Map each manager name to its firm's most frequent spelling, `canonical_gestor`.

    Spellings with the same normalised name belong to one firm. A normalised name also matches

    - the top-ranked name under its tax id, if their core names (stop words removed) are similar;
    - the top-ranked name with the same tax id and the same core name;
    - the top-ranked name that differs only by legal form or one typo, under the same tax id or, if
      it has none, under any tax id.

    Normalised names under different tax ids are therefore never merged, however similar. Neither
    are names containing different numbers, or spellings with no alphanumeric characters. Each name
    is compared only with the top-ranked name in each of its blocks, avoiding all-pairs comparison.
    """
    tax_id = nullif(normalize_name(col("cpf_cnpj_gestor")), lit(""))
    filings = (
        registry.filter(col("gestor").isNotNull())
        .groupBy("gestor", tax_id.alias("tax_id"))
        .agg(count("*").alias("funds"))
        .withColumn(
            "name", coalesce(nullif(normalize_name(col("gestor")), lit("")), "gestor")
        )
    )
    filings = materialize(filings, "filings")
    ranked_names = materialize(_rank_names(filings), "names")
    edges = _match_within_tax_ids(ranked_names).unionByName(
        _match_by_spelling(ranked_names)
    )
    firms = connected_components(edges, "name", "leader").toDF("name", "firm")

    spellings = (
        filings.groupBy("gestor", "name")
        .agg(F.sum("funds").alias("funds"))
        .join(firms, "name", "left")
        .withColumn("firm", coalesce("firm", "name"))
    )
    sort_key = struct(-col("funds"), -length("name"), length("gestor"), "gestor")
    firm_totals = spellings.groupBy("firm").agg(
        min_by("gestor", sort_key).alias("canonical_gestor"),
        F.sum("funds").alias("firm_funds"),
        count("*").alias("firm_spellings"),
    )
    return spellings.join(materialize(firm_totals, "firms"), "firm").select(
        "gestor", "canonical_gestor", "funds", "firm_funds", "firm_spellings"
    )


def with_canonical_managers(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace each `gestor` with its firm's canonical name."""
    joined = df.join(matches.select("gestor", "canonical_gestor"), "gestor", "left")
    return joined.withColumn("gestor", col("canonical_gestor")).select(*df.columns)


def _rank_names(filings: DataFrame) -> DataFrame:
    """Return each normalised name with its most frequent tax id and a `standing` ranking struct.

    The struct's trailing fields are used for matching: `stem` (the name without its legal form),
    `core` (the stem without stop words) and `numbers`.
    """
    normalized = filings.withColumn("words", normalize_words(col("gestor"))).filter(
        "words != ''"
    )
    agg_exprs = F.sum("funds").alias("funds"), F.min("words").alias("words")
    sort_key = when(col("tax_id").isNotNull(), struct("funds", "tax_id"))
    by_tax_id = normalized.groupBy("name", "tax_id").agg(*agg_exprs)
    names = by_tax_id.groupBy("name").agg(
        max_by("tax_id", sort_key).alias("tax_id"), *agg_exprs
    )
    stem = regexp_replace("words", f"( ({'|'.join(_LEGAL_FORMS)}))+$", "")
    rank_key = struct(
        col("tax_id").isNotNull().alias("has_id"),
        "funds",
        length("name").alias("letters"),
        "name",
        replace(stem, lit(" ")).alias("stem"),
        regexp_replace(stem, rf"\b({'|'.join(_COMMON_WORDS)})\b| ", "").alias("core"),
        regexp_extract_all(stem, lit(_NUMBER_PATTERN), 0).alias("numbers"),
    )
    return names.select("name", "tax_id", rank_key.alias("standing"))


def _match_within_tax_ids(names: DataFrame) -> DataFrame:
    top_names = names.groupBy("tax_id").agg(F.max("standing").alias("best"))
    edit_distance = levenshtein("standing.core", "best.core")
    return (
        names.join(materialize(top_names, "leaders"), "tax_id")
        .filter("standing.numbers = best.numbers AND best.core != ''")
        .filter(edit_distance <= MAX_EDIT_DISTANCE_RATIO * length("best.core"))
        .select("name", col("best.name").alias("leader"))
    )


def _match_by_spelling(names: DataFrame) -> DataFrame:
    """Fuzzy-match names using symmetric-delete blocking.

    Names one typo apart share a blocking key, because deleting at most one character from each
    makes them equal.
    """
    current, best = col("standing"), col("best")

    def generate_deletion_variants(text: Column) -> Column:
        positions = sequence(lit(1), length(text) + 1)
        return transform(positions, lambda pos: overlay(text, lit(""), pos, 1))

    def is_typo(field: str) -> Column:
        edit_distance = levenshtein(current[field], best[field])
        sorted_chars = [sort_array(split(side[field], "")) for side in (current, best)]
        return (edit_distance <= 1) | (edit_distance == 2) & (
            sorted_chars[0] == sorted_chars[1]
        )

    exact_keys = array(
        *(concat(lit(f"{field} "), current[field]) for field in ("stem", "core"))
    )
    blocking_keys = array_distinct(
        concat(
            exact_keys,
            generate_deletion_variants(current["name"]),
            generate_deletion_variants(current["stem"]),
        )
    )
    blocked = names.withColumns(
        {"block": explode(blocking_keys), "numbers": current["numbers"]}
    )
    tax_id_scope = coalesce("tax_id", lit(_WILDCARD_ID))
    top_names = (
        blocked.withColumn(
            "scope", explode(array_distinct(array(tax_id_scope, lit(_WILDCARD_ID))))
        )
        .groupBy("scope", "block", "numbers")
        .agg(F.max(current).alias("best"), count("*").alias("names"))
        .filter("names > 1")
    )
    meets_min_length = (
        greatest(length(current["core"]), length(best["core"]))
        >= MIN_FUZZY_MATCH_LENGTH
    )
    is_same_firm = (
        (current["stem"] == best["stem"])
        | current["has_id"]
        & (current["core"] == best["core"])
        & (current["core"] != "")
        | meets_min_length & (is_typo("stem") | is_typo("name"))
    )
    return (
        blocked.withColumn("scope", tax_id_scope)
        .join(materialize(top_names, "leaders"), ["scope", "block", "numbers"])
        .filter(is_same_firm)
        .groupBy("name")
        .agg(F.max(best)["name"].alias("leader"))
    )
