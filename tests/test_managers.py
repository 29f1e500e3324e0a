"""Test fuzzy matching of fund manager names."""

import pandas as pd
from pyspark.sql.functions import lit

from macrofund.analytics.managers import match_manager_names
from macrofund.catalog import QUERIES
from macrofund.schemas import BENCHMARK_VALUES
from macrofund.sources.inputs import read_input
from tests.brute_force import read_input_rows
from tests.builders import make_df
from tests.comparison import assert_matches_reference_sql, to_tuples
from tests.odd_inputs import write_inputs


def canonical_names(matches) -> dict[str, str]:
    return dict(to_tuples(matches.select("gestor", "canonical_gestor")))


def test_name_variants_merge_unless_ids_or_numbers_differ(spark):
    # The firm names and IDs are fictitious.
    canonical = "AURORA GESTÃO LTDA"
    variants = [
        ("Aurora  Gestao Ltda.", "1"),
        ("AURORA GESTÃO LTDA", None),
        ("AURRA GESTÃO LTD", "1"),
    ]
    variants += [("AUROAR GESTÃO LTDA", None), ("AURORA GESTÃO LTDAA", "")]
    non_matches = [
        ("AURORO GESTÃO LTDA", "2"),
        ("BOREAL CAPITAL", "1"),
        ("CASA 1", None),
        ("CASA 2", None),
        ("", None),
    ]
    rows = [(canonical, "1")] * 3 + variants + non_matches + [(None, "1")]
    result = canonical_names(
        match_manager_names(
            make_df(spark, "gestor string, cpf_cnpj_gestor string", rows)
        )
    )
    assert result == {canonical: canonical} | {
        name: canonical for name, _ in variants
    } | {name: name for name, _ in non_matches}


def test_legal_suffixes_and_common_words_cause_no_false_splits_or_merges(spark):
    # The firm names and IDs are fictitious.
    canonical = "AURORA GESTAO DE RECURSOS LTDA"
    variants = [
        ("AURORA GESTAO DE RECURSOS S.A.", None),
        ("AURORA GESTAO DE RECURSOS", None),
    ]
    variants += [("AURORA GESTAO", "1"), ("AURORA GESTAO DE RECUROS S/A", None)]
    non_matches = [("AURORA CAPITAL", None), ("AURORA GESTAO DE RECURSOS EIRELI", "2")]
    non_matches += [("AB ASSET", "3"), ("AC ASSET", None), ("BX ASSET", None)]
    non_matches += [
        ("FUNDO II GESTORA", "4"),
        ("FUNDO I GESTORA", None),
        ("FUNDO III GESTORA", "4"),
    ]
    non_matches += [
        ("BOREAL", "5"),
        ("OREALS", None),
        ("-", "6"),
        ("***", "7"),
        ("LTDA", None),
    ]
    rows = [(canonical, "1")] * 3 + variants + non_matches
    registry = make_df(spark, "gestor string, cpf_cnpj_gestor string", rows)
    expected = {name: canonical for name, _ in rows} | {
        name: name for name, _ in non_matches
    }
    assert canonical_names(match_manager_names(registry)) == expected


def test_misspelled_former_name_maps_to_the_former_name(spark):
    rows = (
        [("AURORA", "1")] * 3 + [("BOREAL", "1")] * 2 + [("BORAL", "1"), ("BOREA", "2")]
    )
    registry = make_df(spark, "gestor string, cpf_cnpj_gestor string", rows)
    result = canonical_names(match_manager_names(registry))
    assert result == {
        "AURORA": "AURORA",
        "BOREAL": "BOREAL",
        "BORAL": "BOREAL",
        "BOREA": "BOREA",
    }


def test_name_matching_resolves_firms_without_ids(spark, sample):
    registry = read_input(spark, sample, "fund_registry")
    name_mapping = canonical_names(
        match_manager_names(registry.withColumn("cpf_cnpj_gestor", lit("")))
    )
    managers = pd.DataFrame(
        to_tuples(registry.select("gestor", "cpf_cnpj_gestor").dropna()),
        columns=["name", "id"],
    )
    managers["firm"] = managers["name"].map(name_mapping)
    assert managers["name"].nunique() > managers["id"].nunique()
    assert (
        managers["firm"].nunique()
        == managers["id"].nunique()
        == managers.groupby(["firm", "id"]).ngroups
    )


def test_firm_ranking_matches_manager_ranking_with_canonical_names(
    spark, folder, tmp_path
):
    name_mapping = canonical_names(QUERIES["manager_name_matching"](spark, folder))
    tables = {
        name: read_input_rows(folder, name)
        for name in ("daily_reports", *BENCHMARK_VALUES)
    }
    registry = [
        row | {"gestor": name_mapping.get(row["gestor"])}
        for row in read_input_rows(folder, "fund_registry")
    ]
    corrected_dir = write_inputs(tmp_path, {**tables, "fund_registry": registry})
    assert_matches_reference_sql(
        QUERIES["top_manager_firms"](spark, folder), corrected_dir, "top_managers"
    )
