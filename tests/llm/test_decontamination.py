"""Tests for benchmark contamination detection. All benchmark questions are synthetic."""

from __future__ import annotations

import pandas as pd
import pytest

from pricewright.llm import queries
from pricewright.llm.decontamination import (
    BLOCK_TOKENS,
    MatchConfig,
    find_leaks,
    flag_contamination,
)
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, frame, collect_as_dict, collect_rows

QUESTION = (
    "{0} walks {2} {4} with {1} and then {0} runs {3} {4} while {1} rests. "
    "How many {4} more than {1} has {0} covered after {1} joins again?"
)
ORIGINAL = QUESTION.format("Ann", "Bob", 3, 5, "miles")
ALTERED_QUESTION = (
    "Ann walks 3 km with Bob and then Cid runs 5 miles while Dee rests. "
    "How many feet more than Eve has Fay covered after Gus joins again?"
)
PASSAGE = generate_text("passage", 40)
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, PASSAGE),
    (3, PASSAGE),
    (4, "why do zebras nap?"),
]
BENCHMARK_ITEMS += [
    (5, None),
    (6, ""),
    (7, "1 2 3 4 5 6 7 8 9"),
    (None, generate_text("unnumbered", 20)),
]

# Maps each text to its expected (contaminated, item_id, reparameterised).
CASES = {
    f"before {ORIGINAL} after": (True, 1, False),
    ORIGINAL.lower(): (True, 1, False),
    ORIGINAL.upper().replace(" ", " |\n"): (True, 1, False),
    QUESTION.format("Zoë", "Li", "1,200", 7.5, "km"): (True, 1, True),
    QUESTION.format("Zoë", "Li", 1, 2, "km")
    + " "
    + QUESTION.format("Li", "Kim", 4, 4, "feet"): (True, 1, True),
    ALTERED_QUESTION: (False, None, False),
    QUESTION.format("Kim", "Kim", 3, 5, "miles"): (False, None, False),
    " ".join(PASSAGE.split()[10:23]): (True, 2, False),
    " ".join(PASSAGE.split()[10:22]): (False, None, False),
    f"{LONG_TEXT} {PASSAGE}": (True, 2, False),
    "So, why do zebras nap all day?": (True, 4, False),
    "9 8 7 6 5 4 3 2 1 0": (False, None, False),
    generate_text("unnumbered", 20): (True, None, False),
}


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(broadcast_bytes=0)],
    ids=["broadcast", "shuffled"],
)
def test_flags_only_contaminated_documents(spark, matching):
    docs = documents(
        spark,
        [*enumerate(CASES), (None, ORIGINAL), (0, "same id, clean"), *EDGE_CASE_ROWS],
    )
    flags = flag_contamination(
        docs, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS), matching
    )
    expected = [(doc_id, *outcome) for doc_id, outcome in enumerate(CASES.values())] + [
        (None, True, 1, False)
    ]
    expected += [
        (doc_id, False, None, False) for doc_id, _ in [(0, ""), *EDGE_CASE_ROWS]
    ]
    assert_same_rows(
        collect_rows(flags, "doc_id", "contaminated", "item_id", "reparameterised"),
        expected,
    )


def test_reports_coverage_and_offset_for_each_matched_item(spark):
    docs = documents(spark, [(1, "one two three " + " ".join(PASSAGE.split()[10:30]))])
    leaks = find_leaks(docs, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    assert sorted(collect_rows(leaks, "item_id", "coverage", "first_token")) == [
        (2, 0.5, 3),
        (3, 0.5, 3),
    ]


def test_treats_digits_and_number_words_as_template_slots(spark):
    question = "a farm has {} hens and buys {} more so that {} hens lay {} eggs for each one of the {} cooks"
    slot_values = [
        ("three", 4, "three", 9, 2),
        (7, "six", 7, "forty", "five"),
        ("two", "six", "ten", "forty", "five"),
    ]
    docs = documents(
        spark, enumerate(question.format(*values) for values in slot_values)
    )
    leaks = find_leaks(
        docs, frame(spark, BENCHMARK_SCHEMA, [(1, question.format(*slot_values[0]))])
    )
    assert sorted(collect_rows(leaks, "doc_id", "coverage", "reparameterised")) == [
        (0, 1, False),
        (1, 1, True),
    ]


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(broadcast_bytes=0)],
    ids=["broadcast", "shuffled"],
)
def test_detects_mostly_numeric_and_unsegmented_items(spark, matching):
    arithmetic = "What is 48213 * 9917 + 305 - 12 / 4?"
    series = "give the median of {} 12 13 14 15 16 17 18 19 20 21 {}"
    items = [
        arithmetic,
        "地球上最高的山峰是哪一座？",
        "いちばん長い川はどれですか",
        "แม่น้ำสายใดยาวที่สุด",
        series.format(11, 22),
        "?!",
    ]
    cases = {
        f"Try this. {arithmetic} Good luck": [(0, 1, False)],
        arithmetic.upper(): [(0, 1, False)],
        "What is 1 * 2 + 3 - 4 / 5?": [],
        "老师问我们地球上最高的山峰是哪一座然后就下课了": [(1, 1, False)],
        "地球上有很多山峰": [],
        "ではいちばん長い川はどれですかと聞いた": [(2, 1, False)],
        "ครูถามว่าแม่น้ำสายใดยาวที่สุดในโลก": [(3, 1, False)],
        series.format(11, 22): [(4, 1, False)],
        "give the median of " + " ".join(map(str, range(50, 62))): [(4, 9 / 16, True)],
        "pages 12 13 14 15 16 17 18 19 20 21": [],
    }
    leaks = find_leaks(
        documents(spark, enumerate(cases)),
        frame(spark, BENCHMARK_SCHEMA, list(enumerate(items))),
        matching,
    )
    expected = [
        (doc_id, *leak)
        for doc_id, doc_leaks in enumerate(cases.values())
        for leak in doc_leaks
    ]
    assert (
        sorted(collect_rows(leaks, "doc_id", "item_id", "coverage", "reparameterised"))
        == expected
    )


def test_detects_full_passage_across_block_boundaries(spark):
    offsets = range(BLOCK_TOKENS - 45, BLOCK_TOKENS + 5)
    docs = documents(
        spark,
        [(offset, f"{generate_text(offset, offset)} {PASSAGE}") for offset in offsets],
    )
    leaks = find_leaks(docs, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)).where(
        "item_id = 2"
    )
    assert sorted(collect_rows(leaks, "doc_id", "first_token", "coverage")) == [
        (offset, offset, 1) for offset in offsets
    ]


def test_empty_tables(spark):
    assert flag_contamination(
        documents(spark, []), frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).isEmpty()
    flags = flag_contamination(
        documents(spark, [(1, ORIGINAL)]), frame(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_rows(flags, "contaminated") == [(False,)]


def test_query_flags_only_documents_containing_benchmark_items(spark, sample):
    items = pd.read_parquet(f"{sample}/benchmark.parquet").text.str.lower()
    texts = (
        pd.read_parquet(f"{sample}/documents.parquet")
        .set_index("doc_id")
        .text.str.lower()
    )
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_as_dict(
            queries.benchmark_decontamination(spark, sample), "doc_id", "contaminated"
        )
        == expected
    )
