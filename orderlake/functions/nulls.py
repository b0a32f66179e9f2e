"""Null-like text tokens.

Raw text columns carry placeholders instead of real nulls. The landing step
turns exactly these values into null, with case-sensitive matching and no
trimming, so that ' NA' or 'na' stay text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values read as missing: the empty string and the usual spreadsheet and
# dataframe spellings of "not available".
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def null_if_token(col: str | Column) -> Column:
    """The column's value, or null when it is null or one of NULL_TOKENS."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*NULL_TOKENS), c)
