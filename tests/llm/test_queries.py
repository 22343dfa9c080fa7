"""Tests for the named queries on the standard dataset, checked against brute-force results and held-out labels."""

import html
import re

import pytest

from callpulse.llm import queries
from callpulse.llm.__main__ import main
from callpulse.sources.tables import read_table
from tests.compare import collect_sorted_tuples
from tests.test_plans import get_query_plan


@pytest.mark.parametrize(
    ("query", "column", "least"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_classifiers_meet_minimum_held_out_accuracy(
    spark, data_dir, query, column, least
):
    scored_pdf = (
        query(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (scored_pdf["predicted"] == scored_pdf[column]).mean() >= least


def test_language_detection_meets_minimum_held_out_accuracy(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    predictions_pdf = (
        queries.document_languages(spark, data_dir)
        .where("held_out")
        .join(docs_df, "doc_id")
        .toPandas()
    )
    assert (predictions_pdf["lang_pred"] == predictions_pdf["lang"]).mean() >= 0.99


def test_page_texts_extracts_article_blocks(spark, data_dir):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?p>|</h1>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_sorted_tuples(
        read_table(spark, data_dir, "pages"), "page_id", "html"
    )
    expected = [
        (page_id, extract_article_text(page_html)) for page_id, page_html in pages
    ]
    assert (
        collect_sorted_tuples(queries.page_texts(spark, data_dir), "page_id", "text")
        == expected
    )


def test_benchmark_leaks_reports_exact_matches_with_zero_edits(spark, data_dir):
    def read_normalized_texts(table_name: str, id_col: str) -> list[tuple[int, str]]:
        rows = collect_sorted_tuples(
            read_table(spark, data_dir, table_name), id_col, "text"
        )
        return [
            (row_id, re.sub(r"[\W_]+", " ", f" {text.lower()} "))
            for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents", "doc_id")
        for item_id, item_text in items
        if item_text in text
    ]
    assert expected
    assert (
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, data_dir).where("edits = 0"),
            "doc_id",
            "item_id",
        )
        == expected
    )


def test_explode_and_filter_do_not_reevaluate_sampling_udf(spark, tiny_dir):
    plan = get_query_plan(
        queries.sampled_segmentations(spark, tiny_dir).where("round_trip")
    )
    assert plan.count(") ArrowEvalPython") == 1


def test_cli_saves_segmentations_that_round_trip(spark, tiny_dir, tmp_path):
    main(
        ["sampled_segmentations", "--data", tiny_dir, "--save", str(tmp_path / "saved")]
    )
    saved_pdf = spark.read.parquet(str(tmp_path / "saved")).drop("ids").toPandas()
    assert saved_pdf["round_trip"].all()
    assert (
        saved_pdf["doc_id"].nunique()
        == read_table(spark, tiny_dir, "documents").count()
    )
