"""Column expressions: every function returns a JVM-side Column."""

from ledgerlens.functions.dates import ordinal_date, iso_date_text, month_start
from ledgerlens.functions.numeric import clip, equal_width_bin, safe_ratio
from ledgerlens.functions.text import null_tokens, standardize_text

__all__ = [
    "ordinal_date",
    "iso_date_text",
    "month_start",
    "clip",
    "equal_width_bin",
    "safe_ratio",
    "null_tokens",
    "standardize_text",
]
