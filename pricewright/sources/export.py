"""CSV export of recommendations for the pricing team."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources import files
from pricewright.sources.csv_files import LOSSLESS_CSV_OPTIONS, scan_csv
from pricewright.sources.schemas import RECOMMENDATIONS_SCHEMA, to_ddl

_PART_NAME_TEMPLATE = "recommendations-{:06d}.csv"
_PART_NAME_PATTERN = re.compile(r"recommendations-\d{6}\.csv")


def export_csv(ranked_df: DataFrame, folder: str) -> None:
    """Export ranked recommendations to ``folder`` so that any CSV reader sees each product once.

    Each file has a header, and reading the files in name order yields the rows in rank order. All files
    are staged first, so a failed job leaves the previous export intact. They are then renamed to fixed
    names, overwriting the old files. No path is deleted: files left over from a larger export are
    replaced with header-only files.
    """
    spark = ranked_df.sparkSession
    staging = files.TemporaryFolder(spark, folder, prefix="_unfinished")
    try:
        ranked_df.selectExpr(*RECOMMENDATIONS_SCHEMA).write.csv(
            f"{staging.path}/parts", **LOSSLESS_CSV_OPTIONS
        )
        part_names = (
            name
            for name in files.children(spark, f"{staging.path}/parts")
            if name.endswith(".csv")
        )
        part_paths = [
            f"{staging.path}/parts/{name}"
            for name in sorted(part_names, key=lambda name: int(name.split("-")[1]))
        ]
        existing_part_count = sum(
            bool(_PART_NAME_PATTERN.fullmatch(name))
            for name in files.children(spark, folder)
        )
        for index in range(len(part_paths), existing_part_count):
            part_paths.append(f"{staging.path}/header-{index}.csv")
            files.write_text(
                spark, part_paths[-1], ",".join(RECOMMENDATIONS_SCHEMA) + "\n"
            )
        for index, part_path in enumerate(part_paths):
            files.publish_file(
                spark, part_path, f"{folder}/{_PART_NAME_TEMPLATE.format(index)}"
            )
    finally:
        staging.remove()


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read an export folder, or any CSV file with the same columns. Empty strings are read as null."""
    if _PART_NAME_TEMPLATE.format(0) in files.children(spark, path):
        return spark.read.csv(
            path,
            to_ddl(RECOMMENDATIONS_SCHEMA),
            multiLine=True,
            mode="FAILFAST",
            **LOSSLESS_CSV_OPTIONS,
        )
    return scan_csv(spark, path, RECOMMENDATIONS_SCHEMA, multi_line=True)
