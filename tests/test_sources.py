"""Tests for CSV reading, CSV export and table storage. All CSV data, including malformed lines, is synthetic."""

from __future__ import annotations

import csv
import gzip
from datetime import datetime
from functools import partial
from types import SimpleNamespace

import pandas as pd
import pytest

from pricewright.distributed.concurrent import run_concurrently
from pricewright.functions.sql import with_columns
from pricewright.operators.rules import rank_recommendations
from pricewright.plans.loading import RawStore, load_tables
from pricewright.sources import files, scratch
from pricewright.sources.csv_files import read_delivery, scan_csv
from pricewright.sources.csv_records import (
    select_accepted_records,
    select_rejected_records,
    validate_lines,
)
from pricewright.sources.export import export_csv, read_recommendations
from pricewright.sources.schemas import (
    CSV_LINES_SCHEMA,
    FEED_SCHEMAS,
    RECOMMENDATIONS_SCHEMA,
    to_ddl,
)
from pricewright.sources.store import KeyedTable, Table
from tests.support import assert_same_rows, frame, collect_as_dict, collect_rows

KEY_VALUE_SCHEMA = "key string, value int"


def make_failing_df(spark):
    return spark.range(8, numPartitions=4).selectExpr(
        "'k' AS key", "if(id = 7, raise_error('lost'), 1) AS value"
    )


def test_scan_csv_infers_types_and_preserves_spaces_and_commas(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'name,price,quantity\n"nuts, ""salted"" ",1.5,2\nbar ,,3\n'
    )
    df = scan_csv(spark, str(tmp_path / "a.csv"))
    assert df.dtypes == [("name", "string"), ("price", "double"), ("quantity", "int")]
    assert collect_rows(df) == [('nuts, "salted" ', 1.5, 2), ("bar ", None, 3)]


def test_scan_csv_applies_schema_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "timestamp,extra,competitor_product_id\n2025-03-09 02:30:00.000001,x,007\n"
    )
    df = scan_csv(spark, str(tmp_path), FEED_SCHEMAS["competitor_pricing"])
    assert collect_rows(df) == [("007", None, datetime(2025, 3, 9, 2, 30, 0, 1))]


def test_validate_lines_accepts_valid_and_rejects_malformed_lines(spark):
    long_text = 'x"",' * 50_000
    expected_channels = {
        '"a,""b""",1.5': 'a,"b"',
        f'"{long_text}",1': long_text.replace('""', '"'),
        ' 5" tub ,""': ' 5" tub ',
        '"",': None,
    }
    expected_reasons = {'"open,1': "shape", '"closed"early,1': "shape", ",1,": "shape"}
    expected_reasons |= {"channel,price": "value", "x, 1": "value"}
    lines = ["channel,price", *expected_channels, "", *expected_reasons]
    rows = [
        ("f", line_no, "raw_transactions", line)
        for line_no, line in enumerate(lines, start=1)
    ]
    validated_df = validate_lines(frame(spark, to_ddl(CSV_LINES_SCHEMA), rows))
    accepted = collect_as_dict(
        select_accepted_records(validated_df, "raw_transactions"), "line_no", "channel"
    )
    assert accepted == dict(enumerate(expected_channels.values(), start=2))
    assert (
        collect_as_dict(select_rejected_records(validated_df), "raw_line", "reason")
        == expected_reasons
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    landing_dir = tmp_path / "drop zone é"
    (landing_dir / "consumer_insights").mkdir(parents=True)
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    (landing_dir / "consumer_insights" / "a+b 100%.csv").write_bytes(
        "\r\n".join([*lines, ""]).encode("utf-8-sig")
    )
    (landing_dir / "transactions.csv.gz").write_bytes(gzip.compress(b"order_id\n"))
    (landing_dir / "Product_Metadata.CSV").write_text("product_id")
    (landing_dir / "consumer_insights" / "notes.txt").write_text("not a delivery")

    expected = [
        ("consumer_insights/a+b 100%.csv", n, "consumer_insights", line)
        for n, line in enumerate(lines, 1)
    ]
    expected.append(("transactions.csv.gz", 1, "raw_transactions", "order_id"))
    expected.append(("Product_Metadata.CSV", 1, "product_metadata", "product_id"))
    expected.append(("consumer_insights/notes.txt", 1, "not_csv", "not a delivery"))
    assert sorted(collect_rows(read_delivery(session, str(landing_dir)))) == sorted(
        expected
    )


def test_reload_overwrites_tables_and_quarantine(spark, tmp_path):
    landing_dir = tmp_path / "in"
    store_path = str(tmp_path / "out")
    landing_dir.mkdir()
    for text in ("persona,user_id\nold,a\nbroken\n", "user_id\nb\nb\nc,surplus\n"):
        (landing_dir / "consumer_insights.csv").write_text(text)
        tables = load_tables(spark, str(landing_dir), store_path)
    assert collect_rows(tables.consumer_insights) == [("b", None, None)] * 2
    assert tables.raw_transactions.dtypes == list(
        FEED_SCHEMAS["raw_transactions"].items()
    )
    assert collect_rows(
        RawStore(spark, store_path).quarantine(), "line_no", "raw_line", "reason"
    ) == [(4, "c,surplus", "shape")]


def test_export_preserves_special_characters_and_rank_order(spark, tmp_path):
    texts = ["plain", " a, b ", '"', '""', "\\", '\\"', "\t", "a\nb", "a\r\nb", "\r"]
    texts += ["#1", "null", "— 抹茶 \U0001f600", "\0"]
    rows = [
        dict.fromkeys(["product_id", "category", "risk_level"], text)
        | {"revenue_impact": index * 1234567.89, "elasticity": 1e-4}
        for index, text in enumerate(texts)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = rank_recommendations(
        frame(session, to_ddl(RECOMMENDATIONS_SCHEMA), rows)
    )
    export_csv(ranked_df.limit(1), str(tmp_path))
    export_csv(ranked_df, str(tmp_path))
    part_files = sorted(tmp_path.glob("*.csv"))
    assert_same_rows(
        collect_rows(read_recommendations(spark, str(tmp_path))),
        collect_rows(ranked_df),
    )

    records = []
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    assert len(part_files) > 1 and list(records[0]) == list(RECOMMENDATIONS_SCHEMA)
    assert [record["category"] for record in records] == texts[::-1]


def test_standard_csv_readers_see_only_last_successful_export(spark, tmp_path):
    df = frame(
        spark,
        to_ddl(RECOMMENDATIONS_SCHEMA),
        [{"product_id": name} for name in "abcdef"],
    ).repartition(4)
    export_csv(df, str(tmp_path))
    export_csv(df.where("product_id < 'c'").coalesce(1), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        export_csv(
            with_columns(
                df, action="if(product_id = 'f', raise_error('lost'), 'MAINTAIN')"
            ),
            str(tmp_path),
        )
    assert sorted(
        collect_rows(spark.read.csv(str(tmp_path), header=True), "product_id")
    ) == [("a",), ("b",)]
    assert sorted(pd.concat(map(pd.read_csv, tmp_path.rglob("*.csv"))).product_id) == [
        "a",
        "b",
    ]


def test_trusted_load_parses_common_formats_using_per_file_headers(spark, tmp_path):
    sales_dir = tmp_path / "drop zone" / "transactions"
    sales_dir.mkdir(parents=True)
    (sales_dir / "a [1].csv").write_bytes(
        b'order_id,price,timestamp,channel\n007,1.84E1,2025-03-09," a\r\nb"\n'
    )
    (sales_dir / "b.CSV").write_bytes(
        "timestamp,quantity,order_id\r\n2025-03-09T02:30:00,2.0,o\r\n".encode(
            "utf-8-sig"
        )
    )
    load = partial(
        load_tables, spark, str(sales_dir.parent), str(tmp_path / "store"), trusted=True
    )
    expected = [
        ("007", None, None, 18.4, None, datetime(2025, 3, 9), " a\r\nb"),
        ("o", None, None, None, 2, datetime(2025, 3, 9, 2, 30), None),
    ]
    assert sorted(collect_rows(load().raw_transactions)) == expected

    for text, error_pattern in {
        "price\nfree\n": 'Unreadable price "free" in .*c.csv',
        "price\n1,2\n": "c.csv",
    }.items():
        (sales_dir / "c.csv").write_text(text)
        with pytest.raises(Exception, match=error_pattern):
            load()
    assert (
        sorted(
            collect_rows(
                RawStore(spark, str(tmp_path / "store")).tables().raw_transactions
            )
        )
        == expected
    )


def test_reads_recommendations_exported_by_another_tool(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        "product_id,current_units,action\r\np,2015.0,MAINTAIN\r\n"
    )
    recommendations_df = read_recommendations(spark, str(tmp_path / "old.csv"))
    assert collect_rows(recommendations_df, "current_units", "action") == [
        (2015, "MAINTAIN")
    ]


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    original_df = table.replace(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="lost"):
        table.replace(make_failing_df(spark))
    assert collect_rows(Table(spark, str(tmp_path)).read()) == [("a", 1)]

    assert collect_rows(table.replace(frame(spark, KEY_VALUE_SCHEMA, [("b", 2)]))) == [
        ("b", 2)
    ]
    assert collect_rows(original_df) == [("a", 1)]
    assert table.superseded() and not set(table.superseded()) & set(table.folders())


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in (0, 1, 1, 0):
        table.append(frame(spark, KEY_VALUE_SCHEMA, [("a", version)]), version)
    assert sorted(collect_rows(table.read())) == [("a", 0), ("a", 1)]


def test_merge_upserts_and_deletes_across_compactions(spark, tmp_path):
    batches = [
        {"a": 1, None: 1, "b": 1},
        {"a": None},
        {None: 2, "c": 2},
        {"a": 3, "b": None},
    ]
    batches += [{}, {None: None}, {"b": 5}]
    expected = {}
    for version, batch in enumerate(batches):
        table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
        table.merge(
            frame(spark, KEY_VALUE_SCHEMA, batch.items()),
            version,
            delete_where="value IS NULL",
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert collect_as_dict(table.read(), "key", "value") == expected
        assert len(table.folders()) <= 3
    assert collect_rows(table.upserts(version)) == [("b", 5)]


def test_staging_uses_session_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file for file in staged_df.inputFiles()
    )


def test_scratch_scope_deletes_only_files_staged_inside_it(spark):
    unscoped_df = scratch.stage(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, [lambda: scratch.stage(spark.range(3)).inputFiles()]
        )
        assert scoped_files and all(files.exists(spark, file) for file in scoped_files)
    assert not any(files.exists(spark, file) for file in scoped_files)
    assert unscoped_df.count() == 3


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(stub_session, "sales")
