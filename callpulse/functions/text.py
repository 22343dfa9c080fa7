"""Text expressions for tokenization, hashing, normalization and formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bround,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha2,
    unhex,
    upper,
    when,
)

from callpulse.functions import ColumnOrName, as_column


def words(text: ColumnOrName = "text") -> Column:
    """Tokenize the lowercased text into maximal runs of Unicode letters. Null text gives an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def distinct_words(text: ColumnOrName = "text") -> Column:
    """Return the text's `words` with duplicates removed."""
    return array_distinct(words(text))


def matching_words(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return the lowercased `keywords` that occur among the text's `words`.

    A substring prefilter skips tokenization for texts that cannot match. Raises `ValueError` if a keyword contains
    non-letter characters, since it could never match.
    """
    if invalid_keywords := [word for word in keywords if not word.isalpha()]:
        raise ValueError(
            f"a keyword must consist of letters only, unlike {invalid_keywords[0]!r}"
        )
    keywords = [word.lower() for word in keywords]
    may_match = lower(text).rlike("|".join(keywords))
    return array_intersect(
        lit(keywords).cast("array<string>"), words(when(may_match, as_column(text)))
    )


def text_digest(text: ColumnOrName = "text") -> Column:
    """Return the SHA-256 digest of the full text, or null for null input.

    Jobs that only compare texts for equality shuffle this 32-byte digest instead of the text.
    """
    return unhex(sha2(text, 256))


def normalize_ticker(ticker: ColumnOrName = "ticker") -> Column:
    """Uppercase the ticker and remove all whitespace. Returns null if the result is empty."""
    return nullif(upper(regexp_replace(ticker, r"[\s\p{Z}]", "")), lit(""))


def format_as_integer(number: ColumnOrName) -> Column:
    """Format a number as an integer string, rounding half to even. Returns null for null, NaN and infinity."""
    return bround(number, 0).try_cast("decimal(38,0)").cast("string")
