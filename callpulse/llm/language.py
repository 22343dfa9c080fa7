"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. A trigram is encoded by rotating its letter vectors by their
position and multiplying them (binding). A text profile is the sum of its trigram vectors (bundling), and a language
prototype is the sum of its example profiles. A text is assigned to the prototype with the highest cosine similarity.
"""

import hashlib
import unicodedata
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
    xxhash64,
)

from callpulse.llm.arrays import changes, find_runs
from callpulse.llm.columns import text_or_empty, with_struct_fields
from callpulse.llm.texts import blocks, apply_block_udf, struct_array

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double>"
_NGRAM_SIZE = 3
_ROW_BITS = 8
_TEXTS_PER_BATCH = 1 << _ROW_BITS
_NGRAMS_PER_BATCH = 1024
# Profiles are quantized to integer multiples of this step before summing, so prototypes do not depend on row order.
_QUANTIZATION_STEP = 2.0**-20


class LanguagePrototypes(NamedTuple):
    """One unit-length prototype vector per language, sorted by language."""

    languages: list[str]
    vectors: np.ndarray


def _encode_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return the lowercase letter ids (0 is a word separator), the text index of each letter, and the alphabet."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint8), [len(text) + 2 for text in texts]
    )
    unique_points = np.flatnonzero(np.bincount(code_points))
    letters = [
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in map(chr, unique_points)
    ]
    alphabet, alphabet_indices = np.unique(letters, return_inverse=True)
    lookup = np.zeros(unique_points[-1] + 1, np.int32)
    lookup[unique_points] = alphabet_indices
    letter_ids = lookup[code_points]
    keep_mask = (letter_ids > 0) | changes(letter_ids, text_indices)
    return letter_ids[keep_mask], text_indices[keep_mask], alphabet.tolist()


def _positional_letter_bits(alphabet: list[str], dimensions: int) -> list[np.ndarray]:
    """Return the bit-packed letter vectors rotated by each trigram position. A set bit represents -1."""
    digests = b"".join(
        hashlib.shake_128(letter.encode()).digest(dimensions // 8)
        for letter in alphabet
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
        len(alphabet), dimensions
    )
    return [
        np.packbits(np.roll(bits, position, axis=1), axis=1)
        for position in range(_NGRAM_SIZE)
    ]


def compute_text_profiles(texts: list[str], dimensions: int) -> np.ndarray:
    """Compute an L2-normalized profile for each of up to 256 texts. Texts with no letters get a zero vector.

    Each trigram is weighted by `ceil(sqrt(count))` so that one repeated word cannot dominate the profile.
    """
    letter_ids, text_indices, alphabet = _encode_letters(texts)
    shape = (len(alphabet),) * _NGRAM_SIZE
    codes = (letter_ids[:-2].astype(np.int64) * len(alphabet) + letter_ids[1:-1]) * len(
        alphabet
    ) + letter_ids[2:]
    keys = np.sort(
        (codes << _ROW_BITS | text_indices[2:])[text_indices[2:] == text_indices[:-2]]
    )
    run_starts, counts = find_runs(changes(keys))
    codes = keys[run_starts] >> _ROW_BITS
    rows = keys[run_starts] % _TEXTS_PER_BATCH
    weights = np.ceil(np.sqrt(counts))
    is_new_ngram = changes(codes)
    ngrams = codes[is_new_ngram]
    columns = np.cumsum(is_new_ngram) - 1

    positional_bits = _positional_letter_bits(alphabet, dimensions)
    negative_weights = np.zeros((len(texts), dimensions), np.float32)
    for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
        letters = np.unravel_index(ngrams[start : start + _NGRAMS_PER_BATCH], shape)
        ngram_bits = np.bitwise_xor.reduce(
            [bits[letter] for bits, letter in zip(positional_bits, letters)]
        )
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _NGRAMS_PER_BATCH])
        )
        weight_matrix = np.zeros((len(texts), len(ngram_bits)), np.float32)
        weight_matrix[rows[batch_slice], columns[batch_slice] - start] = weights[
            batch_slice
        ]
        negative_weights += weight_matrix @ np.unpackbits(ngram_bits, axis=1).astype(
            np.float32
        )
    profiles = np.bincount(rows, weights, len(texts))[:, None] - 2.0 * negative_weights

    has_letter = np.zeros(len(texts), bool)
    has_letter[
        text_indices[np.array([letter.isalpha() for letter in alphabet])[letter_ids]]
    ] = True
    return (
        profiles
        * has_letter[:, None]
        / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)
    )


def _sum_profiles_by_language(
    dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the quantized text profiles by language within one partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for block in blocks(batch["text"], _TEXTS_PER_BATCH):
            profiles = np.rint(
                compute_text_profiles(batch["text"][block].to_pylist(), dimensions)
                / _QUANTIZATION_STEP
            ).astype(np.int64)
            for language, profile in zip(batch["lang"][block].to_pylist(), profiles):
                totals[language] = totals.get(language, 0) + profile
    for language, total in totals.items():
        if total.any():
            yield pa.record_batch(
                {
                    "lang": [language] * dimensions,
                    "axis": np.arange(dimensions),
                    "total": total,
                }
            )


def fit_language_prototypes(
    examples: DataFrame, *, examples_per_language: int = 5000, dimensions: int = 2048
) -> LanguagePrototypes:
    """Fit language prototypes from the `text` and `lang` columns, ignoring rows with a null language or no letters.

    Languages with more than `examples_per_language` rows are downsampled to about that many by text hash.
    Only the prototypes are collected to the driver. Raises `ValueError` for more than `MAX_LANGUAGES` languages.
    """
    if dimensions < 8 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")
    examples = examples.select(
        text_or_empty().alias("text"), col("lang").cast("string")
    ).dropna()
    counts = examples.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = {
        language: examples_per_language / count
        for language, count in counts
        if count > examples_per_language
    }
    if fractions:
        fraction = try_element_at(
            map_from_arrays(lit(list(fractions)), lit(list(fractions.values()))),
            col("lang"),
        )
        examples = examples.filter(
            xxhash64("text") / 2.0**64 + 0.5 <= coalesce(fraction, lit(1.0))
        )

    partial_sums = examples.mapInArrow(
        partial(_sum_profiles_by_language, dimensions),
        "lang string, axis long, total long",
    )
    sums = (
        partial_sums.groupBy("lang", "axis")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    sums = sums.sort_by([("lang", "ascending"), ("axis", "ascending")])
    vectors = sums["total"].to_numpy().reshape(-1, dimensions).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguagePrototypes(sums["lang"].to_pylist()[::dimensions], vectors)


def _predict(model: LanguagePrototypes, texts: pa.Array) -> pa.StructArray:
    profiles = compute_text_profiles(texts.to_pylist(), model.vectors.shape[1])
    undetermined_scores = np.where(profiles.any(axis=1), -np.inf, np.inf)
    scores = np.column_stack([profiles @ model.vectors.T, undetermined_scores]).round(9)
    labels = pa.array([*model.languages, UNDETERMINED])
    return struct_array(
        lang_pred=labels.take(scores.argmax(axis=1)),
        score=scores[:, :-1].max(axis=1, initial=0.0),
    )


def identify_language(docs: DataFrame, model: LanguagePrototypes) -> DataFrame:
    """Add `lang_pred`, the closest language to the full `text`, and `score`, its cosine similarity floored at 0.

    Null texts and texts with no letters get `und` and 0, as do all texts if the model has no languages. Ties go
    to the first language in sort order. Each row is scored independently, including duplicates.
    """
    return with_struct_fields(
        docs,
        apply_block_udf(
            partial(_predict, model),
            _PREDICTION_SCHEMA,
            text_or_empty(),
            max_rows=_TEXTS_PER_BATCH,
        ),
    )


def filter_known_languages(
    docs: DataFrame, model: LanguagePrototypes, min_score: float | None = None
) -> DataFrame:
    """Keep rows whose text has a cosine similarity of at least `min_score` to some language, adding no columns.

    The default threshold is three standard deviations of the similarity between random vectors. Texts with no
    letters are always dropped. If the model has no languages to compare against, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    min_score = 3 / model.vectors.shape[1] ** 0.5 if min_score is None else min_score

    def is_known_language(texts: pa.Array) -> pa.Array:
        language, score = (
            field.to_numpy(zero_copy_only=False)
            for field in _predict(model, texts).flatten()
        )
        return pa.array((language != UNDETERMINED) & (score >= min_score))

    return docs.filter(
        apply_block_udf(
            is_known_language, "boolean", text_or_empty(), max_rows=_TEXTS_PER_BATCH
        )
    )
