"""Small test corpora. All text is synthetic: random syllables, with placeholders for toxic words."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

SYLLABLES = {
    "north": ("ka", "ri", "mo", "ten", "lu", "sa", "vik", "or", "hal", "ni"),
    "south": ("zé", "pua", "gio", "qui", "ão", "bes", "xu", "dé", "fra", "ço"),
    "east": ("жи", "ра", "ко", "нет", "лу", "да", "мы", "сво", "ют", "пе"),
}
TOXIC_WORDS = ("grobnax", "fluzzwit", "drabbock")

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "text_hash document score words lines line tokens template shingles node high low host keep n_dropped at "
    "length offset piece sequence_id item_id label rejected threshold component_id n_words block position"
).split()


def generate_text(seed: object, num_words: int = 80, language: str = "north") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def inject_toxic_words(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(3):
        words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


LONG_TEXT = generate_text("long", 200_000)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "Word"),
    (9005, "İ É ß x \U0001f600 \0 12"),
    (9006, "x" * 50_000),
    (9007, LONG_TEXT),
    (9008, generate_text("repeated row")),
    (9008, generate_text("repeated row")),
    (9009, generate_text("one id")),
    (9009, generate_text("two texts")),
    (None, generate_text("no id")),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build documents from (id, text[, language[, source]]) tuples, by default adding columns with conflicting names."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    docs = frame(spark, DOCUMENTS_SCHEMA, padded_rows).repartition(3)
    return docs.withColumns(
        dict.fromkeys(
            CONFLICTING_COLUMN_NAMES if add_conflicting_columns else (), lit("extra")
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def load_corpus_into_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    return connection
