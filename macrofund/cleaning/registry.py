"""Validation and type casting of fund registry lines.

Validation is stricter than for the daily reports: only the fund id is trimmed, and a value that
does not fit its column type is a validation error instead of becoming null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from macrofund.functions.dates import parse_iso_date
from macrofund.functions.text import clean_fund_id, null_if_token
from macrofund.schemas import DATE, REGISTRY_FIELDS, REGISTRY_TEXT_LIMITS

_DATE_FIELDS = [name for name, dtype in REGISTRY_FIELDS.items() if dtype == DATE]
_DECIMAL_FIELDS = {
    name: dtype
    for name, dtype in REGISTRY_FIELDS.items()
    if isinstance(dtype, DecimalType)
}


def clean_registry_lines(lines: DataFrame) -> DataFrame:
    """Replace null tokens with nulls and trim the fund id. A blank id becomes null."""
    cleaned_columns = {name: null_if_token(col(name)) for name in REGISTRY_FIELDS}
    return lines.withColumns(
        {**cleaned_columns, "cnpj_fundo": clean_fund_id(col("cnpj_fundo"))}
    )
