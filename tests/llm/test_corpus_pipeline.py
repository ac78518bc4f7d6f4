"""End-to-end pipeline tests on a corpus seeded with a test case for each stage."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricewright.llm import queries
from pricewright.sources.scratch import stage
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    inject_toxic_words,
)
from tests.plans import physical_plan, recorded
from tests.support import make_arrow_table, assert_same_rows, collect_rows

FOOTER = generate_text("footer", 60)
QUESTION = generate_text("question", 25)


def write_corpus(folder, **tables: list[tuple]) -> str:
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = [(i, generate_text(i)) for i in range(150)] + list(
        dict.fromkeys(EDGE_CASE_ROWS)
    )
    toxic = [(i, inject_toxic_words(generate_text(i), i)) for i in range(150, 200)]
    with_footer = [(i, f"{generate_text(i)}\n{FOOTER}") for i in (300, 301, 302)]
    footer_deduped = [
        (300, generate_text(300)),
        (301, generate_text(301)),
        with_footer[2],
    ]
    duplicates = [
        (400, generate_text(1)),
        (401, f"{generate_text(2)} and more"),
        (9008, generate_text("repeated row")),
    ]
    contaminated = [
        (500, f"{generate_text(500)} {QUESTION} {generate_text(501)}"),
        (None, QUESTION.upper()),
    ]
    labels = [(i, 1, int(i >= 150)) for i in range(190)]
    folder = write_corpus(tmp_path, labels=labels, benchmark=[(1, QUESTION)])

    toxic_null_id = [(None, inject_toxic_words(generate_text(0), 0))]
    input_docs = docs = documents(
        spark, clean + toxic + toxic_null_id + with_footer + duplicates + contaminated
    )
    remaining_by_stage = [
        with_footer + duplicates + contaminated,
        footer_deduped + duplicates + contaminated,
        footer_deduped + contaminated,
        footer_deduped,
    ]
    for (_, run_stage), remaining in zip(
        corpus_pipeline.STAGES[:-1], remaining_by_stage, strict=True
    ):
        docs = stage(run_stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        assert_same_rows(collect_rows(docs, "doc_id", "text"), clean + remaining)
    first_pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).where("piece = 0")
    assert_same_rows(collect_rows(first_pieces, "doc_id"), collect_rows(docs, "doc_id"))


def test_cli_writes_documents_and_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda master: spark)
    folder = write_corpus(
        tmp_path,
        documents=[(i, generate_text(i // 2), None, None, None) for i in range(4)],
    )
    corpus_pipeline.main([folder, f"{tmp_path}/out"])
    assert sorted(
        collect_rows(
            queries.read_table(spark, f"{tmp_path}/out", "documents"), "doc_id"
        )
    ) == [(0,), (2,)]
    (sequence,) = queries.read_table(spark, f"{tmp_path}/out", "sequences").collect()
    assert (
        sorted(sequence.doc_ids) == [0, 2]
        and len(sequence.token_ids) == 4 * sequence.length
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.host_quality_rules,
        queries.line_dedup,
        queries.benchmark_decontamination,
        queries.license_scan,
    ],
)
def test_rules_and_scans_avoid_python_udfs_and_cross_joins(spark, data_root, query):
    session = spark.newSession()
    with recorded(session, physical_plan) as plans:
        query(session, f"{data_root}/sf0.001").collect()
    forbidden_nodes = (
        "EvalPython",
        "InArrow",
        "InPandas",
        "CartesianProduct",
        "NestedLoopJoin",
    )
    assert plans and not [
        node for node in forbidden_nodes for plan in plans if node in plan
    ]
