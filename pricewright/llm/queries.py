"""Predefined corpus queries over a folder with the Parquet tables ``documents``, ``labels`` and ``benchmark``.

Queries that fit a model exclude one fold of documents from training and flag those rows as ``held_out``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2

from pricewright.llm.decontamination import flag_contamination
from pricewright.llm.host_rules import apply_host_rules
from pricewright.llm.jaccard_join import jaccard_join
from pricewright.llm.language_id import fit_language_model
from pricewright.llm.learning import in_fold
from pricewright.llm.license_scan import scan_licenses
from pricewright.llm.line_dedup import build_keep_bitmaps, build_filtered_texts
from pricewright.llm.packing import pack_pieces
from pricewright.llm.parity_sketch import SimilarityConfig
from pricewright.llm.quality_classifier import fit_quality_classifier
from pricewright.llm.suffix_tree import fit_suffix_tree
from pricewright.llm.tokenizing import tokenize_pieces
from pricewright.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calibrated probability that each document is high quality."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    scores_df = fit_quality_classifier(
        docs, read_table(spark, folder, "labels").where(~held_out)
    ).score(docs)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", _prediction_column(0.5)
    )


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary language and all detected languages, in descending order of share."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    predictions_df = fit_language_model(docs.where(~held_out)).identify(docs)
    languages = array_join("mixture.lang", ",").alias("languages")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule metrics and whether it and its source pass the quality rules."""
    results_df = apply_host_rules(read_table(spark, folder, "documents"))
    return results_df.withColumn("failed_rules", array_join("failed_rules", ",")).drop(
        "text_hash"
    )


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model and a unigram baseline."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 1)
    model = fit_suffix_tree(docs.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scores_df = model.score(docs)
    return scores_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and link count at 90% Jaccard similarity on three-word shingles."""
    components_df = jaccard_join(
        read_table(spark, folder, "documents"), SimilarityConfig(words=3, percent=90)
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a checksum of the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    checksum = sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256")
    return build_filtered_texts(docs, build_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", checksum
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, with predictions at the default and per-language thresholds."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    scores_df = classify_toxicity(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = _prediction_column(DEFAULT_THRESHOLD)
    return scores_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return flag_contamination(docs, benchmark).drop("text_hash")


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document."""
    licenses_df = scan_licenses(read_table(spark, folder, "documents"))
    return licenses_df.withColumn("licenses", array_join("licenses", ",")).drop(
        "text_hash"
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of token IDs. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, word_by_word=True
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the output of ``build_training_pieces``, replacing each piece's token IDs with a checksum."""
    pieces = (
        build_training_pieces(docs)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def _prediction_column(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
