"""The fund registry's CSV files."""

import io

from pyspark.sql import DataFrame

from macrofund.schemas import REGISTRY_FIELDS
