"""Fund similarity and clustering on yearly profiles (a calendar year's twelve monthly returns)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    year,
)

from macrofund.dashboards.filters import filter_plausible
from macrofund.functions.finance import MONTHS_PER_YEAR
from macrofund.operators.kmeans import kmeans
from macrofund.operators.neighbours import nearest_neighbours

# Normalized profiles are rounded to this many decimals to remove floating-point noise.
_SHAPE_DECIMALS = 12


def build_yearly_profiles(monthly: DataFrame) -> DataFrame:
    """Build a `vector` of returns for each year (`group`) and fund (`id`) with all 12 months."""
    monthly_return = struct(
        "ano_mes", col("rentabilidade_mes_pct").cast("double").alias("earned")
    )
    return (
        filter_plausible(monthly)
        .groupBy(year("ano_mes").alias("group"), col("cnpj_fundo").alias("id"))
        .agg(sort_array(collect_list(monthly_return))["earned"].alias("vector"))
        .filter(size("vector") == MONTHS_PER_YEAR)
    )


def similar_funds(monthly: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each fund's nearest neighbors by yearly profile, across all funds in the same year."""
    neighbors = nearest_neighbours(
        build_yearly_profiles(monthly), MONTHS_PER_YEAR, num_peers
    )
    return neighbors.toDF("ano", "cnpj_fundo", "peer_cnpj", "peer_rank", "distance")


def cluster_by_style(monthly: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster each year's funds with k-means on mean-centered, L2-normalized profiles."""

    def array_sum(values: Column | str) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    normalized = (
        build_yearly_profiles(monthly)
        .filter(array_min("vector") < array_max("vector"))
        .withColumn("level", array_sum("vector") / MONTHS_PER_YEAR)
        .withColumn("moves", transform("vector", lambda x: x - col("level")))
        .withColumn("size", sqrt(array_sum(transform("moves", lambda x: x * x))))
        .withColumn(
            "vector",
            transform("moves", lambda x: F.round(x / col("size"), _SHAPE_DECIMALS)),
        )
        .select("group", "id", "vector")
    )
    clustered = kmeans(normalized, MONTHS_PER_YEAR, num_clusters).drop("vector")
    return clustered.toDF("ano", "cnpj_fundo", "cluster_id", "distance")
