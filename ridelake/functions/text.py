"""Text and contact normalization expressions.

Unicode NFC normalization has no Spark built-in, so it is the one Python
helper here: an Arrow-batched pandas UDF that runs per batch on the
executors.  Everything else (case folding, splitting, masking) is a JVM
expression.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (nulls stay null)."""
    return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


# Word characters are Unicode letters and decimal digits; anything else splits.
NON_WORD = r"[^\p{L}\p{Nd}]+"


def words(text: Column) -> Column:
    """Lower-cased words of an already normalized text, empty pieces dropped."""
    pieces = F.split(F.lower(text), NON_WORD)
    return F.filter(pieces, lambda w: F.length(w) > 0)


def normalized_email(email: Column) -> Column:
    """lower(trim(email)); null when the result is empty."""
    cleaned = F.lower(F.trim(email))
    return F.when(F.length(cleaned) > 0, cleaned)


def phone_digits(phone: Column) -> Column:
    """Digits of a phone number with every other character removed."""
    return F.regexp_replace(phone, r"[^0-9]", "")


def phone_key(phone: Column, min_digits: int = 7) -> Column:
    """Comparable phone key: digits, the '99' country prefix dropped.

    Numbers are landed as '+99 555 123 4567', '(555) 123-4567' or
    '5551234567'; dropping a leading '99' from a 12-digit string makes the
    three forms equal.  Keys with fewer than ``min_digits`` digits are null.
    """
    digits = phone_digits(phone)
    local = F.when((F.length(digits) == 12) & digits.startswith("99"),
                   F.substring(digits, 3, 10)).otherwise(digits)
    return F.when(F.length(digits) >= min_digits, local)


def has_visible_text(text: Column) -> Column:
    """True when the text holds a character that is not white space."""
    return F.coalesce(text.rlike(r"[^\s\p{Z}]"), F.lit(False))
