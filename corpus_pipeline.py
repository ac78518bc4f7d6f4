"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the corpus directory, which contains the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the document schema.

Edge cases follow the underlying operators: null and empty texts pass every filter unless the labels train it
to reject them, long texts are not truncated, null ids get no special treatment, duplicate rows that contain
words are deduplicated, extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright import build_session
from pricewright.llm.decontamination import find_leaks
from pricewright.llm.documents import remove
from pricewright.llm.jaccard_join import drop_near_duplicates
from pricewright.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from pricewright.llm.packing import assemble_sequences, pack_pieces
from pricewright.llm.parity_sketch import SimilarityConfig
from pricewright.llm.queries import (
    SEQUENCE_TOKENS,
    build_packing_manifest,
    read_table,
    build_training_pieces,
)
from pricewright.llm.toxicity import drop_toxic
from pricewright.sources.scratch import stage, stage_result

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in three or more documents, keeping each in only one document."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove(
        docs, stage(find_leaks(docs, read_table(spark, sf_dir, "benchmark")), "leaks")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every document to a training sequence."""
    return build_packing_manifest(docs)


STAGES: list[Stage] = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Apply the stages in order to the ``documents`` table.

    Each result is written as Parquet to the shared checkpoint directory and read back by the next stage. It is
    deleted once that stage has written its own output.
    """
    if not stages:
        return read_table(spark, sf_dir, "documents")
    name, stage_fn = stages[-1]
    return stage_result(
        spark, lambda: stage_fn(spark, run(spark, sf_dir, stages[:-1]), sf_dir), name
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Write the cleaned documents of a corpus and its training sequences with their token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the Parquet tables documents and sequences"
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--tokenizers", help="folder of the tokenizer file; by default $TOKENIZER_DIR"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    run(spark, args.corpus, STAGES[:-1]).write.parquet(
        f"{args.output}/documents.parquet"
    )
    pieces = build_training_pieces(
        read_table(spark, args.output, "documents"), args.tokenizers
    )
    assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS)).write.parquet(
        f"{args.output}/sequences.parquet"
    )


if __name__ == "__main__":
    main()
