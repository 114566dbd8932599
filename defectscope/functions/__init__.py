"""Column expressions: calendar arithmetic, strict date parsing, the Rayleigh curve."""

from defectscope.functions.dates import coerce_event_dates, month_index, relative_month, strict_iso_date, yyyymm
from defectscope.functions.rayleigh import rayleigh_g, rayleigh_rate, sigma_text, total_defects

__all__ = [
    "coerce_event_dates",
    "month_index",
    "relative_month",
    "strict_iso_date",
    "yyyymm",
    "rayleigh_g",
    "rayleigh_rate",
    "sigma_text",
    "total_defects",
]
