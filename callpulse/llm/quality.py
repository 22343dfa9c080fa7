"""Document quality scoring with RuleFit (Friedman and Popescu, "Predictive learning via rule ensembles").

Boosted trees over text statistics generate candidate rules, a lasso selects a sparse subset, and the selected rules
are compiled into one column expression. Scoring is a single scan that runs entirely in the JVM.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    col,
    exp,
    get,
    greatest,
    left,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    when,
)

from callpulse.llm.columns import temp_column_name, text_or_empty
from callpulse.llm.learning import (
    Condition,
    fit_tree,
    sample_labelled_texts,
    fit_lasso_logistic,
    prior_log_odds,
    sigmoid,
)

Rule = tuple[Condition, ...]

_SHORT_LINE_BYTES = 30
_SEGMENT_WORDS = 200
_RULE_DEPTH = 3
_LEARNING_RATE = 0.5


def with_text_statistics(docs: DataFrame, output_col: str = "statistics") -> DataFrame:
    """Add a struct of numeric features computed over the full `text`. All are 0 for null or empty text."""
    text = text_or_empty()
    temp_names = {
        key: temp_column_name(key) for key in ("words", "lines", "marks", "length")
    }
    words, lines, non_prose, length = map(col, temp_names.values())
    temp_columns = {
        temp_names["words"]: array_remove(split(text, r"\s+"), ""),
        temp_names["lines"]: array_remove(split(text, "\n"), ""),
        # Strip lowercase letters and spaces first, so rarer characters are counted on a much shorter string.
        temp_names["marks"]: regexp_replace(text, r"[a-z \p{Ll}\p{Lo}\p{M}]+", ""),
        temp_names["length"]: F.length(text),
    }

    def ratio(count: Column, total: Column) -> Column:
        return count / greatest(total, lit(1))

    def count_chars(char_class: str) -> Column:
        return F.length(regexp_replace(non_prose, f"[^{char_class}]+", ""))

    def line_ratio(predicate: Callable[[Column], Column]) -> Column:
        return ratio(size(F.filter(lines, predicate)), size(lines))

    n_words, n_lines = size(words), size(lines)
    consecutive_repeats = F.filter(
        words, lambda word, index: word == get(words, index - 1)
    )
    # Count distinct words per segment; over the full text, their ratio would decrease with document length.
    segment_starts = sequence(lit(1), greatest(n_words, lit(1)), lit(_SEGMENT_WORDS))
    n_distinct = aggregate(
        segment_starts,
        lit(0),
        lambda acc, start: acc
        + size(array_distinct(F.slice(words, start, _SEGMENT_WORDS))),
    )
    statistics = {
        "symbol_share": ratio(count_chars(r"\p{S}#%&*@_\\"), length),
        "capital_share": ratio(count_chars(r"\p{Lu}"), length),
        "digit_share": ratio(count_chars(r"\p{N}"), length),
        "punctuation_share": ratio(count_chars(r"\p{P}"), length),
        "non_prose_share": ratio(F.length(non_prose), length),
        "echoed_word_share": ratio(size(consecutive_repeats), n_words),
        "distinct_word_share": ratio(n_distinct, n_words),
        "repeated_line_share": ratio(n_lines - size(array_distinct(lines)), n_lines),
        "closed_line_share": line_ratio(lambda line: line.endswith(".")),
        "trailing_off_line_share": line_ratio(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
        "bullet_line_share": line_ratio(
            lambda line: left(line, lit(1)).isin("-", "*", "•")
        ),
        "short_line_share": line_ratio(
            lambda line: octet_length(line) < _SHORT_LINE_BYTES
        ),
        "stops_per_word": ratio(count_chars(".?。"), n_words),
        "commas_per_word": ratio(count_chars(",，"), n_words),
        "characters_per_word": ratio(length, n_words),
        "words_per_line": ratio(n_words, n_lines),
        "words": n_words,
        "lines": n_lines,
    }
    statistics_struct = struct(
        *(value.cast("double").alias(name) for name, value in statistics.items())
    )
    return (
        docs.withColumns(temp_columns)
        .withColumn(output_col, statistics_struct)
        .drop(*temp_names.values())
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as `intercept` plus the weights of the rules that a text matches."""

    statistics: tuple[str, ...]
    intercept: float
    rules: dict[Rule, float]

    def describe(self) -> list[str]:
        """Return the rules as readable strings, sorted by descending absolute weight."""
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{self.statistics[i]} {'>' if above else '<='} {threshold:.4g}"
                for i, above, threshold in rule
            )
            for rule, weight in sorted(
                self.rules.items(), key=lambda item: -abs(item[1])
            )
        ]

    def compile(self, statistics: Column) -> Column:
        """Build an expression for the probability of good quality from the `with_text_statistics` struct."""

        def to_predicate(condition: Condition) -> Column:
            value = statistics[self.statistics[condition.feature]]
            return (
                value > condition.threshold
                if condition.above
                else value <= condition.threshold
            )

        terms = [
            when(reduce(and_, map(to_predicate, rule)), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced binary tree, so the expression stays shallow even with many rules."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _simplify_path(path: Iterable[Condition]) -> Rule:
    """Convert a tree path to a rule, keeping the last condition per feature and direction as it implies the rest."""
    return tuple(
        sorted(
            {
                (condition.feature, condition.above): condition for condition in path
            }.values()
        )
    )


def _generate_candidate_rules(
    features: np.ndarray, labels: np.ndarray, n_trees: int, seed: int
) -> list[Rule]:
    """Fit boosted trees, each on half of the rows and features, and return their distinct paths, shortest first."""
    rng = np.random.default_rng(seed)
    margins = np.full(len(features), prior_log_odds(labels))
    rules: set[Rule] = set()
    for _ in range(n_trees):
        row_mask = rng.random(len(features)) < 0.5
        feature_subset = np.sort(
            rng.permutation(features.shape[1])[: features.shape[1] // 2]
        )
        tree = fit_tree(
            features[row_mask],
            (labels - sigmoid(margins))[row_mask],
            _RULE_DEPTH,
            min_leaf=2,
            features=feature_subset,
        )
        margins += 4 * _LEARNING_RATE * tree.predict(features)
        rules.update(map(_simplify_path, tree.paths()))
    return sorted(rules, key=lambda rule: (len(rule), rule))


def _deduplicate_rules(
    rules: list[Rule], features: np.ndarray
) -> tuple[list[Rule], np.ndarray]:
    """Return the first rule for each distinct split of the examples, and the example-by-rule indicator matrix."""
    rules_by_split: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for rule in rules:
        mask = reduce(and_, (condition.holds(features) for condition in rule))
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (rule, mask))
    indicators = np.array(
        [mask for _, mask in rules_by_split.values()], np.uint8
    ).reshape(len(rules_by_split), len(features))
    return [rule for rule, _ in rules_by_split.values()], indicators.T


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    trees: int = 40,
    penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`: 1 for good quality).

    Only the statistics of at most `max_examples` labelled documents are collected to the driver. A higher `penalty`
    selects fewer rules. Unless both classes are present, the model has no rules and predicts the smoothed positive
    rate for every text.
    """
    examples = with_text_statistics(sample_labelled_texts(docs, labels, max_examples))
    table = (
        examples.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    feature_names = tuple(table.column_names[2:])
    features = np.column_stack([table[name].to_numpy() for name in feature_names])
    targets = table["label"].to_numpy()
    rules, indicators = _deduplicate_rules(
        _generate_candidate_rules(features, targets, trees, seed), features
    )
    # Floor the penalty so that a rule must explain more than one example, even on a small training set.
    weights, intercept = fit_lasso_logistic(
        indicators, targets, max(penalty, 0.5 / max(len(features), 1))
    )
    return RuleEnsemble(
        feature_names,
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add `score`, the probability that `text` is of good quality.

    Rows are scored independently, so duplicates get the same score. Null text is scored as an empty string.
    """
    stats_col = temp_column_name("statistics")
    return (
        with_text_statistics(docs, stats_col)
        .withColumn("score", model.compile(col(stats_col)))
        .drop(stats_col)
    )
