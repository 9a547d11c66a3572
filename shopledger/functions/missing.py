"""Missing-value tokens.

Exports written by spreadsheet and dataframe tools spell "missing" in many
ways.  A text value equal to one of these tokens (exactly, case included)
is treated as missing; so is a floating-point NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that reads as a missing value in common CSV tooling.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def missing_text_to_null(col: str | Column, tokens=MISSING_TOKENS) -> Column:
    """Null when the text is one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def nan_to_null(col: str | Column) -> Column:
    """Null when a floating-point value is NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def normalize_missing(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Every missing token in text columns and every NaN in float columns -> null.

    Other columns pass through untouched; column order is kept.
    """
    out = []
    for field in df.schema.fields:
        name = f"`{field.name}`"
        if isinstance(field.dataType, T.StringType):
            out.append(missing_text_to_null(F.col(name), tokens).alias(field.name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(F.col(name)).alias(field.name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where a column is null, or NaN for float columns."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()
