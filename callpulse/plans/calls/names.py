"""Speaker name normalization and fuzzy matching.

Spellings that differ in case, whitespace, punctuation, accents, Unicode form, honorifics or surname-first order
normalize to the same name. Within a company, a rare name is also matched to a frequent name one typo away, and a
name with initials is matched to its full form when the match is unambiguous.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    nullif,
    overlay,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    trim,
    xxhash64,
)

from callpulse.sources.workspace import materialize

# Honorifics that may precede a name, and suffixes that may follow it after a comma.
HONORIFICS = ("dr", "mr", "mrs", "ms", "prof")
NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")

# A name is only treated as a typo of another name that is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 5

# Job title terms that change with a promotion and should not affect identity matching.
SENIORITY_TERMS = ("junior", "jr", "associate", "senior", "sr", "lead", "principal")

_INITIALS_PATTERN = r"(?<![^ ])\p{L}(?![^ ])"
_MIDDLE_INITIALS_PATTERN = r"(?<= )(?:\p{L} )+"

_NAME_NORMALIZATION_RULES = (
    (r"[\p{InCombiningDiacriticalMarks}\p{Cf}'’]", ""),
    (rf"^\s*({'|'.join(HONORIFICS)})[.\s]", ""),
    (rf"^([^,]+),(?!\s*(?:{'|'.join(NAME_SUFFIXES)})\b)([^,]+)$", "$2 $1"),
    (r"[^\p{L}\p{M}\p{N}]+", " "),
)


def normalize_name(name_col: str) -> Column:
    """Lowercase a name, strip accents and honorifics, put the given name first and collapse whitespace."""

    @pandas_udf("string")
    def normalize_unicode(raw_names: pd.Series) -> pd.Series:
        return raw_names.str.normalize("NFKD").str.casefold()

    name = normalize_unicode(name_col)
    for pattern, replacement in _NAME_NORMALIZATION_RULES:
        name = regexp_replace(name, pattern, replacement)
    return trim(name)


def normalize_title(title_col: str = "title") -> Column:
    """Lowercase a job title and strip punctuation and `SENIORITY_TERMS`. Return null if the result is empty."""
    base_title = regexp_replace(
        lower(title_col), rf"\b({'|'.join(SENIORITY_TERMS)})\b", ""
    )
    return nullif(trim(regexp_replace(base_title, r"[^\p{L}\p{N}]+", " ")), lit(""))


def _find_typo_corrections(names: DataFrame) -> DataFrame:
    """Map each misspelled name to its correction in the `meant` column.

    Uses symmetric delete matching: two names match if deleting at most one character from each makes them equal.
    Joining on hashes of the deletion variants avoids an all-pairs comparison. Differences in initials or suffixes
    (such as III vs. II) are not treated as typos.
    """
    name = col("name")
    suffix = regexp_extract(name, rf" ({'|'.join(NAME_SUFFIXES)}|[0-9]+)$", 0)
    deletion_variants = (
        names.withColumn(
            "fixed",
            xxhash64(suffix, regexp_extract_all(name, lit(_INITIALS_PATTERN), 0)),
        )
        .withColumn("left_out", explode(sequence(lit(1), length(name) + 1)))
        .withColumn("form", xxhash64(overlay(name, lit(""), "left_out", 1), "fixed"))
        .select("place", "form", "uses", xxhash64(name).alias("own"))
    )
    frequent = deletion_variants.where(col("uses") >= TYPO_FREQUENCY_RATIO)
    most_frequent = frequent.groupBy("place", "form").agg(
        F.max(struct("uses", "own")).alias("common")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    typo_matches = (
        deletion_variants.join(most_frequent.hint("merge"), ["place", "form"])
        .where(col("common.uses") >= TYPO_FREQUENCY_RATIO * col("uses"))
        .groupBy("place", "own")
        .agg(F.max("common")["own"].alias("other"))
    )
    name_lookup = names.select("place", xxhash64(name), name)
    typo_names = typo_matches.join(
        name_lookup.toDF("place", "own", "name"), ["place", "own"]
    )
    return typo_names.join(
        name_lookup.toDF("place", "other", "meant"), ["place", "other"]
    )


def _match_middle_initial_variants(names: DataFrame) -> DataFrame:
    """Map names to their form without middle initials, unless the same `place` has conflicting initials."""
    with_initials = names.where(col("name").rlike(_MIDDLE_INITIALS_PATTERN))
    grouped = with_initials.groupBy(
        "place", regexp_replace("name", _MIDDLE_INITIALS_PATTERN, "").alias("meant")
    )
    return grouped.agg(F.min("name").alias("name"), count("*").alias("fits")).where(
        "fits = 1"
    )


def _match_first_initial_variants(names: DataFrame) -> DataFrame:
    """Map a first initial and surname to the matching full name, if there is exactly one."""
    short_name = regexp_replace(
        regexp_replace("name", _MIDDLE_INITIALS_PATTERN, ""), r"^(\p{L})[^ ]+", "$1"
    )
    candidates = names.where(col("name").rlike(r"^\p{L}[^ ]+ ")).withColumns(
        {"meant": col("name"), "name": short_name}
    )
    matches = candidates.groupBy("place", "name").agg(
        F.min("meant").alias("meant"), count("*").alias("fits")
    )
    return matches.where("fits = 1")


def canonicalize_names(speakers: DataFrame) -> DataFrame:
    """Replace each normalized `name` with its canonical form within its `place`, using `passage_count` as frequency."""
    for matcher in (
        _find_typo_corrections,
        _match_middle_initial_variants,
        _match_first_initial_variants,
    ):
        names = (
            speakers.where("name != ''")
            .groupBy("place", "name")
            .agg(F.sum("passage_count").alias("uses"))
        )
        joined = speakers.join(
            matcher(names).select("place", "name", "meant"), ["place", "name"], "left"
        )
        speakers = materialize(
            joined.withColumn("name", coalesce("meant", "name")).drop("meant")
        )
    return speakers
