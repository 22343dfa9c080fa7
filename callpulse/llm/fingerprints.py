"""Document fingerprints using one-permutation MinHash, implemented with built-in column functions only.

Each shingle is hashed once. The hash's top bits select a bin, and each bin keeps its minimum hash (Li, Owen and Zhang,
2012). An empty bin copies the first non-empty bin in its own probe sequence (Shrivastava, "Optimal densification",
2017). Only the lowest bits of each bin are stored (Li and König, 2010). No shuffle is required.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from callpulse.llm.columns import temp_column_name, text_or_empty

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_RANDOM_PROBES = 12


@dataclass(frozen=True)
class MinHashLayout:
    """MinHash parameters: words per shingle, number of bins and bits stored per bin."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")
        if self.bins < _WORD_BITS or self.bins & (self.bins - 1):
            raise ValueError(f"bins must be a power of two, at least {_WORD_BITS}")
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    @property
    def packed_words(self) -> int:
        """The length of a fingerprint in 32-bit words."""
        return self.bins * self.bits // _WORD_BITS

    def bin_of(self, shingle_hash: Column) -> Column:
        """Return the bin index of a hash. The mapping is monotonic, so sorting hashes also sorts them by bin."""
        return (
            shiftright(shingle_hash, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")


def _index_sequence(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))


def _sorted_shingle_hashes(words: Column, layout: MinHashLayout) -> Column:
    starts = sequence(lit(1), greatest(size(words) - layout.shingle_words + 1, lit(1)))
    return sort_array(
        transform(
            starts, lambda start: xxhash64(F.slice(words, start, layout.shingle_words))
        )
    )


def _min_hash_per_bin(hashes: Column, layout: MinHashLayout) -> Column:
    return F.filter(
        hashes,
        lambda value, i: ~layout.bin_of(value).eqNullSafe(
            layout.bin_of(get(hashes, i - 1))
        ),
    )


def _expand_bins(min_hashes: Column, layout: MinHashLayout) -> Column:
    """Place each minimum hash at its bin index, padding the preceding empty bins with nulls."""

    def pad_with_nulls(value: Column, i: Column) -> Column:
        gap = (
            layout.bin_of(value)
            - coalesce(layout.bin_of(get(min_hashes, i - 1)), lit(-1))
            - 1
        )
        return concat(array_repeat(lit(None).cast("long"), gap), array(value))

    return flatten(transform(min_hashes, pad_with_nulls))


def _densify_bins(bins: Column, min_hashes: Column, layout: MinHashLayout) -> Column:
    """Fill each empty bin with the minimum hash of the first non-empty bin in its probe sequence.

    A bin's probe sequence is the same for all texts: a few random bins, then a random permutation of all bins. The
    permutation guarantees termination, and its first non-empty bin can be found by ranking only the non-empty bins.
    """

    def resolve_bin_value(bin_index: Column) -> Column:
        probes = (
            pmod(F.hash(bin_index, lit(attempt)), lit(layout.bins))
            for attempt in range(_RANDOM_PROBES)
        )
        ranked = transform(
            min_hashes,
            lambda min_hash: struct(
                xxhash64(bin_index, layout.bin_of(min_hash)).alias("turn"),
                min_hash.alias("value"),
            ),
        )
        return coalesce(
            get(bins, bin_index),
            *(get(bins, probe) for probe in probes),
            array_min(ranked)["value"],
        )

    return transform(_index_sequence(layout.bins), resolve_bin_value)


def _pack_as_hex(values: Column, layout: MinHashLayout) -> Column:
    bins_per_word = _WORD_BITS // layout.bits
    base = 1 << layout.bits

    def encode_word(start: Column) -> Column:
        word = aggregate(
            F.slice(values, start, bins_per_word),
            lit(0).cast("long"),
            lambda acc, value: acc * base + value.bitwiseAND(base - 1),
        )
        return lpad(F.hex(word), _WORD_DIGITS, "0")

    return lower(
        array_join(
            transform(sequence(lit(1), size(values), lit(bins_per_word)), encode_word),
            "",
        )
    )


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    layout: MinHashLayout = MinHashLayout(),
) -> DataFrame:
    """Add the MinHash fingerprint of the full text as a hex string.

    Text is lowercased and split on whitespace. A text shorter than one shingle is treated as a single shingle, so
    null, empty and blank texts share a fingerprint. Identical texts have identical fingerprints.
    """
    # Each step is a column that the next references at least twice, which stops Spark from inlining it into a loop.
    words_col, hashes_col, min_hashes_col, bins_col, dense_bins_col = temp_cols = [
        temp_column_name("minhash") for _ in range(5)
    ]
    tokens = array_remove(split(lower(text_or_empty(text_col)), r"\s+"), "")
    return (
        docs.withColumn(words_col, transform(tokens, lambda word: xxhash64(word)))
        .withColumn(hashes_col, _sorted_shingle_hashes(col(words_col), layout))
        .withColumn(min_hashes_col, _min_hash_per_bin(col(hashes_col), layout))
        .withColumn(bins_col, _expand_bins(col(min_hashes_col), layout))
        .withColumn(
            dense_bins_col, _densify_bins(col(bins_col), col(min_hashes_col), layout)
        )
        .withColumn(output_col, _pack_as_hex(col(dense_bins_col), layout))
        .drop(*temp_cols)
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, layout: MinHashLayout = MinHashLayout()
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints; null if either is null.

    The estimate is corrected for chance collisions in the stored bits of different minimum hashes.
    """
    low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, layout.bits))

    def xor_words(word_index: Column) -> Column:
        start = word_index * _WORD_DIGITS + 1
        left_word, right_word = (
            conv(substring(side, start, _WORD_DIGITS), 16, 10).cast("long")
            for side in (left, right)
        )
        return left_word.bitwiseXOR(right_word)

    def add_differing_bins(acc: Column, diff_bits: Column) -> Column:
        folded_bits = reduce(
            lambda a, b: a.bitwiseOR(b),
            (shiftright(diff_bits, n) for n in range(layout.bits)),
        )
        return acc + bit_count(folded_bits.bitwiseAND(low_bit_mask))

    def to_corrected_estimate(num_differing: Column) -> Column:
        estimate = 1 - num_differing / (layout.bins * (1 - 2.0**-layout.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    return aggregate(
        transform(_index_sequence(layout.packed_words), xor_words),
        lit(0),
        add_differing_bins,
        to_corrected_estimate,
    )
