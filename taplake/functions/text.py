"""Normalization of place names, phone numbers and URLs."""

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters removed by default: [^a-zA-Z0-9 ], everything except ASCII letters, digits and spaces.
# The ranges are expanded so that Java's regex engine uses a table lookup, which is several times faster.
UNWANTED_CHARACTERS = f"[^{string.ascii_letters}{string.digits} ]"

MIN_PHONE_LENGTH = 7


def clean_text(text: Column | str, unwanted: str = UNWANTED_CHARACTERS) -> Column:
    """Remove characters matching `unwanted`, then trim and lowercase. Internal spaces are preserved."""
    return F.lower(F.trim(F.regexp_replace(text, unwanted, "")))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def clean_country(text: Column | str) -> Column:
    """Clean a country name. Empty strings become null because partition paths cannot distinguish the two."""
    return empty_to_null(clean_text(text))


def all_non_empty(*column_names: str) -> Column:
    """Return true where all the given string columns are non-null and non-empty."""
    condition = F.lit(True)
    for name in column_names:
        condition &= F.col(name).isNotNull() & (F.col(name) != "")
    return condition


def website_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host, without the scheme, leading `www.` or port; null if there is no host."""
    return empty_to_null(
        F.regexp_extract(
            F.lower(F.trim(url)), r"^(?:https?://)?(?:www\.)?([^/?#:]*)", 1
        )
    )


def phone_number(phone: Column | str) -> Column:
    """Normalize a phone number to digits. Return null for placeholders (too short or a single repeated digit)."""
    digits = F.regexp_replace(phone, f"[^{string.digits}]", "")
    return empty_to_null(
        F.regexp_extract(digits, rf"^(?!(.)\1*+$).{{{MIN_PHONE_LENGTH},}}", 0)
    )


def _normalize_text(text: str) -> str | None:
    decomposed = unicodedata.normalize("NFKD", text)
    filtered = "".join(
        char for char in decomposed if char.isalpha() or char.isdecimal() or char == " "
    )
    return " ".join(unicodedata.normalize("NFC", filtered).lower().split()) or None


@F.pandas_udf(StringType())
def fold_accents(texts: pd.Series) -> pd.Series:
    """Strip accents and punctuation, lowercase and collapse spaces, keeping letters from all scripts.

    Spark has no Unicode normalization, so this runs in Python, once per distinct value in each batch.
    """
    normalized_by_text = {
        text: _normalize_text(text) for text in texts.dropna().unique()
    }
    return texts.map(normalized_by_text.get)
