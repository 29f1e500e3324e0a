"""Cleaning and deduplication of the series feed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, min_by, when
from pyspark.sql.types import DecimalType

from macrofund.schemas import DATE, OBSERVATION, OBSERVATION_KEY

# Daily rates are published to six decimals, and all other series to four.
_RATE_TYPE = OBSERVATION
_NON_RATE_TYPE = DecimalType(10, 4)

# An aggregate function that selects one value by an ordering column: `min_by` or `max_by`.
ValueSelector = Callable[[str, Column], Column]


def clean_observations(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one value per catalogued series and day, with the series' `kind`.

    Null, non-finite and overflowing values are dropped. The first valid observation of each day is
    kept, so revisions are ignored. Deduplication runs for both decimal types before the catalog
    join, so a series with many duplicates cannot skew the join.
    """
    return deduplicate_observations(feed, catalog, valor=min_by).dropna(subset="valor")


def deduplicate_observations(
    feed: DataFrame, catalog: DataFrame, **selectors: ValueSelector
) -> DataFrame:
    """Return the valid value each selector picks by `obs_id`, per catalogued series and day."""
    daily_df = feed.groupBy(
        "series_code", col("observed_at").cast(DATE).alias("date")
    ).agg(
        *(
            array(
                _select_castable_value(selector, _RATE_TYPE),
                _select_castable_value(selector, _NON_RATE_TYPE),
            ).alias(name)
            for name, selector in selectors.items()
        )
    )
    kind_index = when(col("kind") == "rate", 0).otherwise(1)
    return daily_df.join(catalog.select("series_code", "kind"), "series_code").select(
        *OBSERVATION_KEY,
        *(col(name)[kind_index].alias(name) for name in selectors),
        "kind",
    )


def _select_castable_value(selector: ValueSelector, dtype: DecimalType) -> Column:
    overflow_threshold = float(
        f"{'9' * (dtype.precision - dtype.scale)}.{'9' * dtype.scale}5"
    )
    order_key = when(F.abs("valor") < overflow_threshold, col("obs_id"))
    return selector("valor", order_key).cast(dtype).cast(OBSERVATION)
