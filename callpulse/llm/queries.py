"""Queries that run each corpus operator with its production settings on the full tables of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    octet_length,
    posexplode,
    sha2,
    size,
)

from callpulse.llm.columns import text_or_empty
from callpulse.llm.decontamination import find_leaks
from callpulse.llm.html_examples import generate_example_pages
from callpulse.llm.html_text import extract_main_text, fit_block_tree
from callpulse.llm.jaccard import with_near_duplicate_groups
from callpulse.llm.language import fit_language_prototypes, identify_language
from callpulse.llm.passages import remove_repeated_passages
from callpulse.llm.pieces import load_vocabulary, sample_segmentations
from callpulse.llm.quality import fit_quality_rules, score_quality
from callpulse.llm.repeats import remove_repeated_bytes
from callpulse.llm.toxicity import fit_toxicity, score_toxicity
from callpulse.sources.tables import read_table


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether a document is held out from training. Documents with a null `doc_id` are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, sf_dir: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(column).alias("label"))
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, holding out a third of the labels."""
    docs = _read_documents(spark, sf_dir)
    held_out = _is_held_out(1, 3)
    model = fit_quality_rules(
        docs, _read_training_labels(spark, sf_dir, "quality", held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, 0.5)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of each document, holding out a third of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(1, 3)
    predictions_df = identify_language(
        docs, fit_language_prototypes(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a quarter of the labels."""
    docs = _read_documents(spark, sf_dir)
    held_out = _is_held_out(2, 4)
    model = fit_toxicity(docs, _read_training_labels(spark, sf_dir, "toxic", held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, 0.3)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(
        read_table(spark, sf_dir, "pages"),
        fit_block_tree(generate_example_pages(spark)),
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents that quote a benchmark item, with the item, match position and word-level edit distance."""
    return find_leaks(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def sampled_segmentations(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample distinct tokenizations of each document, one per row, and decode each as a round-trip check."""
    sampled_df = sample_segmentations(
        _read_documents(spark, sf_dir), load_vocabulary(model_path)
    )
    exploded_df = sampled_df.select(
        "doc_id", posexplode("segmentations").alias("sample", "drawn")
    )
    return exploded_df.select(
        "doc_id", "sample", size("drawn.ids").alias("n_tokens"), "drawn.*"
    )


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return with_near_duplicate_groups(_read_documents(spark, sf_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of passages in earlier documents."""
    return remove_repeated_passages(_read_documents(spark, sf_dir))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the rest."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_bytes(_read_documents(spark, sf_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
