"""Toxicity classification with a subsequence-kernel support vector machine (SVM).

Labels apply to a sentence or a longer text, but an insult is only a word or two of it. Training therefore first
identifies the words that explain the labels, then fits the SVM to separate them from the words of clean texts. A text
is scored by its highest-margin words, regardless of its length.
"""

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, least, lit

from callpulse.llm.arrays import (
    changes,
    sizes_to_offsets,
    owners_of,
    concat_ranges,
    find_runs,
)
from callpulse.llm.columns import text_or_empty
from callpulse.llm.learning import sample_labelled_texts, sigmoid
from callpulse.llm.string_kernel import (
    LandmarkIndex,
    SubsequenceKernel,
    WordSVM,
    fit_word_svm,
)
from callpulse.llm.texts import list_array, flatten_list_array, apply_block_udf
from callpulse.sources.workspace import materialize, scratch_scope

_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_MAX_WORD_LENGTH = 24
_MIN_SPACED_LETTERS = 4
_MIN_STEM_LENGTH = 4
_MAX_SUFFIX_LENGTH = 4
_MAX_INSULT_THRESHOLD = 3
# The assumed fraction of texts with an insult that are toxic, and the minimum precision required of a candidate.
_INSULT_PRECISION = 0.95
_MIN_PRECISION = 0.7
_RESIDUAL_EVIDENCE_THRESHOLD = 7.0
_MINING_ROUNDS = 2
# A word that occurs only in toxic texts is relabelled as an insult if its margin exceeds this value.
_SUSPECT_MARGIN = -0.6
_SIGMOID_SLOPE = 6.0
# The score of a text that contains at least one insult, but fewer than the threshold.
_BELOW_THRESHOLD_SCORE = 0.25
_TOKEN_CACHE_SIZE = 400_000


class ToxicityModel(NamedTuple):
    """A word-level insult classifier and the number of distinct insults that make a text toxic."""

    machine: WordSVM
    insults_needed: int = 1


def _candidate_words(token: str) -> list[str]:
    """Return the words that a token may represent: each run of letters, and the concatenation of all runs.

    Very long words are split into overlapping chunks.
    """
    parts = _LETTERS_PATTERN.findall(token)
    words = [*parts, "".join(parts)] if len(parts) > 1 else parts
    if len(token) <= _MAX_WORD_LENGTH:
        return words
    step = _MAX_WORD_LENGTH // 2
    return [
        word[i : i + _MAX_WORD_LENGTH]
        for word in words
        for i in range(0, max(len(word) - step, 1), step)
    ]


def _tokenize(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct lowercase tokens, and the token index and text index of each occurrence.

    Runs of space-separated letters are also joined into a token.
    """
    tokens, offsets = flatten_list_array(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
    text_ids = owners_of(offsets)
    is_single_char = pc.utf8_length(tokens).to_numpy() == 1
    run_starts, run_lengths = find_runs(changes(is_single_char, text_ids))
    is_spaced = is_single_char[run_starts] & (run_lengths >= _MIN_SPACED_LETTERS - 1)
    joined_words, joined_text_ids = [], []
    for start, length in zip(run_starts[is_spaced], run_lengths[is_spaced]):
        # The last letter may have punctuation attached, and the first may be a separate word.
        letters = tokens[
            start : min(start + length + 1, offsets[text_ids[start] + 1])
        ].to_pylist()
        word = "".join(
            letter for letter in letters if sum(map(str.isalpha, letter)) == 1
        )
        if len(word) >= _MIN_SPACED_LETTERS:
            joined_words += [word, word[1:]]
            joined_text_ids += [text_ids[start]] * 2
    encoded = pa.concat_arrays(
        [tokens, pa.array(joined_words, tokens.type)]
    ).dictionary_encode()
    return (
        encoded.dictionary.to_pylist(),
        encoded.indices.to_numpy(),
        np.append(text_ids, joined_text_ids).astype(int),
    )


def _distinct_words(texts: pa.Array) -> pa.ListArray:
    tokens, token_ids, text_ids = _tokenize(texts)
    candidates = list(map(_candidate_words, tokens))
    words = pa.array(chain.from_iterable(candidates), pa.string()).dictionary_encode()
    counts = np.array(list(map(len, candidates)), int)
    word_ids = words.indices.to_numpy()[
        concat_ranges(sizes_to_offsets(counts)[token_ids], counts[token_ids])
    ]
    pairs = np.sort(np.repeat(text_ids, counts[token_ids]) << 32 | word_ids)
    pairs = pairs[changes(pairs)]
    return list_array(
        np.searchsorted(pairs >> 32, range(len(texts) + 1)),
        words.dictionary.take(pairs % 2**32),
    )


def _iter_word_patterns(word: str) -> Iterator[str]:
    """Yield the word itself, then the stems that group it with its other inflections."""
    yield word
    for length in range(
        max(len(word) - _MAX_SUFFIX_LENGTH, _MIN_STEM_LENGTH), len(word)
    ):
        yield f"{word[:length]}-"


def _find_insults(
    toxic_texts: pa.ListArray, clean_counts: dict[str, int], num_clean_texts: int
) -> list[str]:
    """Return the words that explain the toxic labels, most frequent first.

    Uses greedy set cover: each step accepts the pattern that covers the most uncovered texts. A remaining pattern is
    then accepted only if its texts are covered by different patterns; otherwise it merely co-occurs with an insult
    in a heavily duplicated text.
    """
    values, offsets = flatten_list_array(toxic_texts)
    encoded = values.dictionary_encode()
    words = encoded.dictionary.to_pylist()
    word_ids = encoded.indices.to_numpy()
    counts = np.bincount(word_ids, minlength=len(words))
    texts_by_word = np.split(
        owners_of(offsets)[np.argsort(word_ids, kind="stable")],
        sizes_to_offsets(counts)[1:-1],
    )
    words_by_pattern = defaultdict(list)
    for word_id, word in enumerate(words):
        if counts[word_id] > clean_counts.get(word, 0):
            for pattern in _iter_word_patterns(word):
                words_by_pattern[pattern].append(word_id)
    clean_hits: Counter[str] = Counter()
    for word, count in clean_counts.items():
        for pattern in _iter_word_patterns(word):
            if pattern in words_by_pattern:
                clean_hits[pattern] += count
    candidates = {}
    for pattern, pattern_word_ids in words_by_pattern.items():
        min_support = max(
            2, clean_hits[pattern] * _MIN_PRECISION / (1 - _MIN_PRECISION)
        )
        if (
            sum(len(texts_by_word[word_id]) for word_id in pattern_word_ids)
            >= min_support
        ):
            texts = np.unique(
                np.concatenate([texts_by_word[word_id] for word_id in pattern_word_ids])
            )
            if len(texts) >= min_support:
                candidates[pattern] = texts

    def score_pattern(pattern: str, num_covered: int, num_toxic: int) -> float:
        """Return the log-likelihood ratio of insult versus ordinary word, with a multiple-comparisons penalty."""
        base_rate = min(max(num_toxic, 1) / (num_toxic + num_clean_texts + 1), 0.5)
        log_ratio = num_covered * np.log(_INSULT_PRECISION / base_rate)
        log_ratio += clean_hits[pattern] * np.log(
            (1 - _INSULT_PRECISION) / (1 - base_rate)
        )
        return log_ratio - 0.8 * np.log(len(words) + len(words_by_pattern))

    covered_by, accepted = np.full(len(toxic_texts), -1), []
    queue = [
        (-len(texts), clean_hits[pattern], pattern)
        for pattern, texts in candidates.items()
    ]
    heapq.heapify(queue)
    while queue:
        neg_gain, clean_count, pattern = heapq.heappop(queue)
        uncovered = candidates[pattern][covered_by[candidates[pattern]] < 0]
        if 2 <= len(uncovered) < -neg_gain:
            heapq.heappush(queue, (-len(uncovered), clean_count, pattern))
        elif (
            len(uncovered) >= 2
            and score_pattern(pattern, len(uncovered), np.count_nonzero(covered_by < 0))
            > 0
        ):
            covered_by[uncovered] = len(accepted)
            accepted.append(pattern)
    accepted += [
        pattern
        for pattern, texts in candidates.items()
        if len(set(covered_by[texts])) >= 3
        and score_pattern(pattern, len(texts), len(toxic_texts))
        > _RESIDUAL_EVIDENCE_THRESHOLD
    ]
    pattern_word_ids = {
        word_id for pattern in accepted for word_id in words_by_pattern[pattern]
    }
    return [
        words[word_id]
        for word_id in sorted(pattern_word_ids, key=lambda i: (-counts[i], words[i]))
    ]


def _augment_with_insertions(insults: list[str], count: int, rng: Random) -> list[str]:
    """Return up to `count` variants of the insults, each with one letter doubled or a random letter inserted."""
    alphabet = sorted(set("".join(insults)))
    variants = []
    for word in (insults * 8)[:count]:
        pos = rng.randrange(len(word))
        variants.append(
            word[: pos + 1]
            + rng.choice([word[pos], rng.choice(alphabet)])
            + word[pos + 1 :]
        )
    return variants


def _fit_insult_svm(
    insults: list[str],
    suspects: list[str],
    clean: list[str],
    kernel: SubsequenceKernel,
    landmarks: int,
    cost: float,
) -> tuple[WordSVM, list[str]]:
    """Fit the SVM with hard negative mining, and return it with the final list of insults.

    The SVM is fitted against a sample of clean words, then refitted with the highest-margin clean words added.
    Before the last fit, `suspects` that resemble insults are relabelled as positives, as in multiple-instance learning.
    """
    rng = Random(0)
    quota = max(landmarks // 4, 1)
    clean_set = set(clean)
    negatives = rng.sample(clean, min(len(clean), 2 * landmarks))
    hard_negatives = []
    for rounds_left in range(_MINING_ROUNDS, -1, -1):
        positives = insults + [
            word
            for word in _augment_with_insertions(insults, 2 * quota, rng)
            if word not in clean_set
        ]
        landmark_words = list(
            dict.fromkeys([*positives[: 2 * quota], *hard_negatives, *negatives])
        )[:landmarks]
        svm = fit_word_svm(
            LandmarkIndex(kernel, landmark_words),
            positives,
            list(dict.fromkeys(hard_negatives + negatives)),
            cost,
        )
        if rounds_left:
            ranked = [
                clean[i]
                for i in np.argsort(-svm.margins(clean), kind="stable")[:landmarks]
            ]
            hard_negatives = hard_negatives + ranked[:quota]
            negatives = negatives + ranked[quota:]
        if rounds_left == 1:
            insults = insults + list(
                compress(suspects, svm.margins(suspects) > _SUSPECT_MARGIN)
            )
    return svm, insults


def _choose_insult_threshold(examples: DataFrame, insults: list[str]) -> int:
    """Return the number of distinct insults that make a text toxic.

    This is 1, unless the labels clearly show that single insults occur in clean texts but seldom alone in toxic ones.
    """
    insult_array = pa.array(insults)

    def count_insults(texts: pa.Array) -> pa.Array:
        words, offsets = flatten_list_array(texts)
        return pa.array(
            np.diff(
                sizes_to_offsets(
                    pc.is_in(words, insult_array).to_numpy(zero_copy_only=False)
                )[offsets]
            )
        )

    insult_count = least(
        arrow_udf(count_insults, "long")("words"), lit(_MAX_INSULT_THRESHOLD)
    )
    histogram = examples.groupBy("label", insult_count).count().collect()
    errors = np.array(
        [
            sum(
                num_texts
                for label, num_insults, num_texts in histogram
                if (num_insults >= threshold) != label
            )
            for threshold in range(1, _MAX_INSULT_THRESHOLD + 1)
        ]
    )
    return int(np.argmax(errors <= errors.min() + np.sqrt(errors[0]))) + 1


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 1024,
    cost: float = 4.0,
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`: sentences or longer) and `labels` (`doc_id`, `label`: 1 for toxic).

    Only the words of at most `max_examples` labelled texts are collected to the driver. If no word explains the
    labels, for example when there are no labels or only one class, the model classifies every text as clean.
    """
    words = apply_block_udf(_distinct_words, "array<string>", col("text")).alias(
        "words"
    )
    with scratch_scope():
        examples = materialize(
            sample_labelled_texts(docs, labels, max_examples)
            .select("label", words)
            .distinct()
        )
        clean_df = examples.where("label = 0")
        toxic_table = examples.where("label = 1").select("words").toArrow()
        count_table = (
            clean_df.select(explode("words").alias("word"))
            .groupBy("word")
            .count()
            .toArrow()
        )
        clean_counts = dict(
            zip(count_table["word"].to_pylist(), count_table["count"].to_pylist())
        )
        toxic_texts = toxic_table["words"].combine_chunks()
        insults = (
            _find_insults(toxic_texts, clean_counts, clean_df.count())
            if clean_counts
            else []
        )
        if not insults:
            return ToxicityModel(
                WordSVM(kernel, pd.Index(np.empty(0, np.uint64)), np.empty(0), -1.0)
            )
        toxic_words, counts = toxic_texts.flatten().value_counts().flatten()
        suspects = set(
            toxic_words.filter(pc.greater(counts, 1)).to_pylist()
        ).difference(clean_counts, insults)
        clean_words = sorted(clean_counts.keys() - set(insults))
        svm, insults = _fit_insult_svm(
            insults, sorted(suspects), clean_words, kernel, landmarks, cost
        )
        return ToxicityModel(svm, _choose_insult_threshold(examples, insults))


def _score_batch(
    model: ToxicityModel, known: dict[str, float], texts: pa.Array
) -> pa.Array:
    """Score a batch of texts. `known` is a per-task cache of token margins."""
    if len(known) > _TOKEN_CACHE_SIZE:
        known.clear()
    tokens, token_ids, text_ids = _tokenize(texts)
    uncached = [token for token in tokens if token not in known]
    candidates = list(map(_candidate_words, uncached))
    margins = np.full(len(uncached), -np.inf)
    candidate_token_ids = owners_of(sizes_to_offsets(list(map(len, candidates))))
    np.maximum.at(
        margins,
        candidate_token_ids,
        model.machine.margins(list(chain.from_iterable(candidates))),
    )
    known.update(zip(uncached, margins.tolist()))
    margins = np.fromiter(map(known.get, tokens), float, len(tokens))[token_ids]
    top_margins = np.full((model.insults_needed, len(texts)), -np.inf)
    for kth_margins in top_margins:
        np.maximum.at(kth_margins, text_ids, margins)
        margins[margins == kth_margins[text_ids]] = -np.inf
    probabilities = sigmoid(_SIGMOID_SLOPE * top_margins)
    return pa.array(
        _BELOW_THRESHOLD_SCORE * probabilities[0]
        + (1 - _BELOW_THRESHOLD_SCORE) * probabilities[-1]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1, which exceeds 0.5 if enough words anywhere in `text` are classified as insults.

    A text that is null or has no letters scores 0. Every row is scored independently, including duplicates.
    """
    return docs.withColumn(
        "score",
        apply_block_udf(partial(_score_batch, model, {}), "double", text_or_empty()),
    )
