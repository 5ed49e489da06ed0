"""Text expressions for missing-value tokens and category clean-up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_tokens(c: Column | str, tokens: Sequence[str], trim: bool = True) -> Column:
    """NULL when the value (trimmed, if asked) is one of the tokens; else the value unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    probe = F.trim(col) if trim else col
    return F.when(~probe.isin(list(tokens)), col)


def standardize_text(c: Column | str) -> Column:
    """Trim, collapse inner white space to one space and upper-case; empty becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    tidy = F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))
    return F.when(tidy != "", tidy)
