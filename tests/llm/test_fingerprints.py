"""Test one-permutation MinHash against a Python reference, and its estimates against exact Jaccard similarities."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from callpulse.llm.fingerprints import MinHashLayout, estimate_jaccard, with_fingerprint
from tests.llm.corpus import (
    documents,
    conflicting_columns_preserved,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    words,
)
from tests.test_plans import get_query_plan


def test_bins_store_low_bits_of_min_hash_and_empty_bins_use_first_filled_probe(spark):
    rng = Random(1)
    layout = MinHashLayout(shingle_words=1, bins=32, bits=8)
    docs = with_fingerprint(
        documents(spark, [generate_text(rng, count) for count in (1, 2, 5, 30, 400)]),
        layout=layout,
    )
    hashed_df = docs.withColumn(
        "hashes",
        expr("transform(split(text, ' '), word -> xxhash64(array(xxhash64(word))))"),
    )
    probes_df = spark.range(32, numPartitions=1).selectExpr(
        "transform(sequence(0, 11), attempt -> pmod(hash(int(id), attempt), 32))",
        "transform(sequence(0, 31), other -> xxhash64(int(id), other))",
    )
    probes = [
        [*random_probes, *np.argsort(fallback_keys)]
        for random_probes, fallback_keys in probes_df.collect()
    ]
    for row in collect_sorted_rows(hashed_df):
        minima = {
            (value >> 59) + 16: value for value in sorted(row["hashes"], reverse=True)
        }
        values = [
            next(
                minima[probe] for probe in [bin_id, *probes[bin_id]] if probe in minima
            )
            for bin_id in range(32)
        ]
        assert row["fingerprint"] == bytes(value % 256 for value in values).hex()


@pytest.mark.parametrize(("bits", "shingles"), [(1, 600), (4, 600), (4, 12)])
def test_estimates_are_unbiased_with_few_bits_and_with_mostly_empty_bins(
    spark, bits, shingles
):
    rng = Random(2)
    layout = MinHashLayout(bits=bits)
    pairs = []
    for _ in range(60):
        tokens = words(rng, shingles * 3 // 2 + 4)
        pairs.append(
            (" ".join(tokens[: shingles + 4]), " ".join(tokens[-shingles - 4 :]))
        )
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    pairs_df = with_fingerprint(
        with_fingerprint(pairs_df, "one", "a", layout), "other", "b", layout
    )
    estimates = np.array(pairs_df.select(estimate_jaccard("a", "b", layout)).collect())
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.025)
    assert estimates.std() < 0.08


def test_fingerprinting_handles_edge_cases(spark):
    rng = Random(3)
    long_text = generate_text(rng, 50_000)
    texts = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two\tWORDS ",
        long_text,
        f"{long_text} {generate_text(rng, 50_000)}",
    ]
    docs = with_fingerprint(
        with_conflicting_columns(
            documents(spark, texts, [0, 1, 2, 3, 4, 4, 6, None]), "fingerprint"
        )
    )
    rows = collect_sorted_rows(docs)
    fingerprints = [row["fingerprint"] for row in rows]
    assert [fingerprints.index(fp) for fp in fingerprints] == [0, 0, 0, 3, 3, 3, 6, 7]
    assert {len(fp) for fp in fingerprints} == {256} and conflicting_columns_preserved(
        rows
    )

    literals = [
        lit(fp).cast("string")
        for fp in (fingerprints[6], fingerprints[7], fingerprints[0], None)
    ]
    same, half, unrelated, missing = (
        spark.range(1)
        .select(*(estimate_jaccard(literals[0], col) for col in literals))
        .first()
    )
    assert (same, missing) == (1, None)
    assert 0 <= unrelated < 0.06 and half == pytest.approx(0.5, abs=0.1)


def test_fingerprinting_avoids_python_udfs_and_shuffles_and_accepts_empty_input(spark):
    docs = with_fingerprint(spark.range(9).selectExpr("string(id) AS text"))
    plan = get_query_plan(docs)
    assert "Python" not in plan and "Exchange" not in plan
    assert (
        plan.count("split(") == plan.count("sort_array(") == plan.count("flatten(") == 1
    )
    assert with_fingerprint(documents(spark, [])).collect() == []


@pytest.mark.parametrize("settings", [{"bits": 3}, {"bins": 100}, {"shingle_words": 0}])
def test_rejects_invalid_layout(settings):
    with pytest.raises(ValueError):
        MinHashLayout(**settings)
