"""String cleaning expressions for raw input."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, when

# Placeholders that publishers and their export tools use for missing values.
NULL_TOKENS = ("", "nan", "NaN", "NA", "N/A", "NULL", "null", "None")

# Characters with the Unicode White_Space property. Spark's `trim` removes only the ASCII space.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)


def null_if_token(text: Column) -> Column:
    """Replace text that exactly matches one of `NULL_TOKENS` with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_fund_id(text: Column) -> Column:
    """Return the trimmed fund id, or null if it is missing, blank or a null token."""
    return nullif(strip(null_if_token(text)), lit(""))
