"""Data-quality audits of the series feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, min_by

from macrofund.cleaning.observations import deduplicate_observations


def find_revisions(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return observations whose latest valid value differs from the first (stored) value."""
    observations = deduplicate_observations(
        feed, catalog, valor=min_by, revised_valor=max_by
    )
    return observations.filter("valor != revised_valor").drop("kind")
