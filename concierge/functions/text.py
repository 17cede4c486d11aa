"""Text normalisation for names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Java's Unicode-aware white space class (the Unicode White_Space property).
UNICODE_WHITESPACE_RUN = r"(?U)\s+"


def collapse_whitespace(c: Column) -> Column:
    """Every run of Unicode white space becomes one space; then trim."""
    return F.trim(F.regexp_replace(c, UNICODE_WHITESPACE_RUN, " "))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode normalisation form C (composes decomposed Hangul and accents).

    Spark has no built-in for it; this runs Arrow-batched inside the tasks."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


@F.pandas_udf(T.StringType())
def nfc_casefold(s: pd.Series) -> pd.Series:
    """NFC, then full Unicode case folding."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).casefold())


def normalised_name(c: Column) -> Column:
    """Name in NFC with white space collapsed and trimmed; case is kept."""
    return collapse_whitespace(nfc(c))


def name_match_key(c: Column) -> Column:
    """Name in NFC, case-folded, white space collapsed and trimmed."""
    return collapse_whitespace(nfc_casefold(c))
