"""Word tokenization using native column expressions, for scans that run entirely in the JVM."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every non-alphanumeric ASCII character is a separator. All other characters are word characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_TRANSLATION_TABLE = (
    ascii_uppercase + _SEPARATORS,
    ascii_lowercase + " " * len(_SEPARATORS),
)


def split_words_column(text: Column | str) -> Column:
    """Split text into an array of words, lowercasing only A-Z. Null text yields an empty array."""
    # Splitting on a single literal character avoids regex matching, which would dominate scan time.
    return F.array_remove(
        F.split(F.translate(F.coalesce(text, F.lit("")), *_TRANSLATION_TABLE), " "), ""
    )


def split_words(text: str) -> list[str]:
    """Split a Python string into words using the same rules as `split_words_column`."""
    return list(
        filter(None, text.translate(str.maketrans(*_TRANSLATION_TABLE)).split(" "))
    )


def explode_words(texts: DataFrame) -> DataFrame:
    """Return one row per word with `doc_id`, the document's `words` array, a zero-based `position` and `word`.

    A document without words gets one row with position 0 and a null word. Generated code passes
    `words` by reference, so drop that column before any shuffle or lambda function, which would copy it.
    """
    tokenized_df = texts.select("doc_id", split_words_column("text").alias("words"))
    exploded_df = tokenized_df.select(
        "doc_id", "words", F.posexplode_outer("words").alias("position", "word")
    )
    return exploded_df.withColumn("position", F.coalesce("position", F.lit(0)))
