"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cardlake.functions.cleaning import (
    clean_zip,
    day_end_instant,
    format_phone,
    iso_instant,
    title_words,
    utc_date,
    year_month,
    yyyymmdd_date,
)
from cardlake.functions.money import cent_sum, cent_sum_or_zero, cents

__all__ = [
    "clean_zip", "day_end_instant", "format_phone", "iso_instant", "title_words",
    "utc_date", "year_month", "yyyymmdd_date", "cent_sum", "cent_sum_or_zero", "cents",
]
