"""Text helpers: phone masking and case-insensitive keyword matching."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def phone_mask(tel: Column) -> Column:
    """First 3 characters, then ``****``, then everything from the 8th character; NULL stays NULL.

    ``13812345678`` -> ``138****5678``; ``+8613812345678`` -> ``+86****2345678``; ``12345`` ->
    ``123****``; ``""`` -> ``****``.
    """
    return F.concat(F.substring(tel, 1, 3), F.lit("****"), F.substring(tel, 8, 1 << 30))


@pandas_udf(StringType())
def casefold(s: pd.Series) -> pd.Series:
    """Full Unicode case folding (``ß`` folds to ``ss``), Arrow-batched.

    Spark's ``lower`` is a per-character lower-casing, which is not the same as case folding.
    """
    return s.str.casefold()


def search_terms(keyword: str | None) -> list[str]:
    """Whitespace-separated terms of a keyword, case-folded; empty for an empty keyword."""
    return [t.casefold() for t in (keyword or "").split()]


def contains_all(folded: Column, terms: list[str]) -> Column:
    """True when the folded text contains every (folded) term; True for no terms."""
    cond = F.lit(True)
    for t in terms:
        cond = cond & F.coalesce(F.instr(folded, F.lit(t)) > 0, F.lit(False))
    return cond
