"""Test the pipeline end to end on a small corpus that exercises every stage."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    conflicting_columns_preserved,
    generate_text,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def corpus() -> tuple[pa.Table, pa.Table, dict[int, str]]:
    """Return the documents, the benchmark items, and the expected output text of each retained document by ID."""
    rng = Random(1)
    original, passage, item, before, after = (
        generate_text(rng, count) for count in (200, 80, 30, 60, 60)
    )
    clean_texts = {
        doc_id: generate_text(rng, count)
        for doc_id, count in zip(range(20, 24), (3, 40, 300, 40_000))
    }
    rows = [
        (0, None),
        (1, ""),
        (2, "404 - 500"),
        (3, "Совсем другой язык, которого никто не учил"),
        (4, original),
        (4, original),
        (5, original),
        (6, f"{original} {generate_text(rng, 5)}"),
        (7, f"{before} {passage}"),
        (8, f"{passage} {after}"),
        (9, passage),
        (10, f"{generate_text(rng, 50)} {item} {generate_text(rng, 50)}"),
        (None, generate_text(rng, 30)),
        *clean_texts.items(),
    ]
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if doc_id in (3, 21) else "xx",
            "source": None,
        }
        | {"n_chars": text and len(text) or None, "ids": "stale"}
        | {name: name for name in CONFLICTING_COLUMNS}
        for doc_id, text in rows
    ]
    table = pa.Table.from_pylist(docs)
    table = table.set_column(3, "source", table["source"].cast(pa.string()))
    return (
        table,
        pa.table({"item_id": [1], "text": [item]}),
        {4: original, 7: f"{before} {passage}", 8: after, **clean_texts},
    )


def test_applies_every_stage_and_retains_clean_documents(spark, corpus, tmp_path):
    docs, items, expected = corpus
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(items, tmp_path / "benchmark.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    rows = collect_sorted_rows(result_df)
    assert [(row["doc_id"], row["text"]) for row in rows] == list(expected.items())
    added_columns = [
        "segmentations",
        "n_tokens",
        "log_prob",
        "log_inclusion",
        "round_trip",
    ]
    assert result_df.columns == [*docs.column_names, *added_columns]
    assert all(
        row["n_chars"] == len(row["text"]) and row["n_tokens"] == len(row["ids"])
        for row in rows
    )
    assert all(row["round_trip"] for row in rows) and conflicting_columns_preserved(
        rows
    )


def test_encode_samples_three_distinct_segmentations_and_flattens_the_first(
    spark, tmp_path
):
    docs = documents(spark, [generate_text(Random(2), 40), "", None])
    rows = collect_sorted_rows(corpus_pipeline.encode(spark, docs, str(tmp_path)))
    assert [
        len({tuple(sample["ids"]) for sample in row["segmentations"]}) for row in rows
    ] == [3, 1, 1]
    assert all(sample["round_trip"] for row in rows for sample in row["segmentations"])
    assert all(
        row[name] == value
        for row in rows
        for name, value in row["segmentations"][0].items()
    )


def test_stages_accept_empty_input_and_preserve_schema_before_encoding(
    spark, corpus, tmp_path
):
    table, items, _ = corpus
    pq.write_table(items, tmp_path / "benchmark.parquet")
    docs = spark.createDataFrame(table).limit(0)
    results = [stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    assert [result.collect() for result in results] == [[]] * 5
