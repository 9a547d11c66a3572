"""Column expressions shared by the operators."""

from shopledger.functions.dates import parse_text_date
from shopledger.functions.money import (as_double, exact, exact_sum, half_away_round,
                                        rounded_mean)
from shopledger.functions.missing import MISSING_TOKENS, missing_text_to_null, nan_to_null

__all__ = [
    "parse_text_date", "exact", "exact_sum", "half_away_round", "rounded_mean", "as_double",
    "MISSING_TOKENS", "missing_text_to_null", "nan_to_null",
]
