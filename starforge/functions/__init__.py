"""Column expressions built from Spark's native functions (no Python UDFs)."""

from starforge.functions.dates import (date_key, fiscal_month, fiscal_quarter, fiscal_year,
                                       is_payday, is_weekend, iso_weekday, month_start,
                                       tenure_years)
from starforge.functions.keys import key_format, u
from starforge.functions.money import exact, fraction, line_value, money
from starforge.functions.text import band, capitalize_first, classify, fold, norm, recode

__all__ = [
    "band", "capitalize_first", "classify", "date_key", "exact", "fiscal_month", "fiscal_quarter",
    "fiscal_year", "fold", "fraction", "is_payday", "is_weekend", "iso_weekday",
    "key_format", "line_value", "money", "month_start", "norm", "recode", "tenure_years", "u",
]
