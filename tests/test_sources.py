"""Tests for file reads, versioned publishing and upserts. All edge-case and malformed strings are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from claimrisk.plans.loading import claims_csv_load, claims_upsert, source_files_export
from claimrisk.runtime.sessions import derive_session
from claimrisk.schemas import PATIENTS, SchemaError
from claimrisk.sources import csv_files, tables
from claimrisk.sources.keyed_table import KeyedTable
from claimrisk.sources.reports import publish_bundle, read_report
from claimrisk.sources.versions import VersionedFolder
from tests.odd_tables import claim_line
from tests.support import (
    assert_same_rows,
    write_data_folder,
    make_dataframe,
    collect_by_key,
    physical_plan,
    read_published_records,
    values,
)

EDGE_CASE_STRINGS = [
    " pad ",
    " ",
    "#",
    "007",
    "é😀",
    "\0",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
]
EDGE_CASE_STRINGS += ['"', '""', 'a,"b"', "\\", '\\"', 'x\\",y']


def make_failing_dataframe(spark):
    """Return a DataFrame that raises when evaluated, to simulate an interrupted run."""
    return spark.range(4).where("id < 3 OR raise_error('stopped') IS NULL")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    csv_files.write_csv(
        make_dataframe(
            spark,
            first=[*EDGE_CASE_STRINGS, "", None],
            last=[*EDGE_CASE_STRINGS, None, ""],
        ),
        f"{tmp_path}/csv",
    )
    rows = csv_files.read_text_columns(spark, f"{tmp_path}/csv").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [*zip(EDGE_CASE_STRINGS, EDGE_CASE_STRINGS), (None, None), (None, None)],
        key=repr,
    )


def test_large_partition_is_written_as_multiple_files_for_parallel_reads(
    spark, tmp_path
):
    csv_files.write_csv(spark.range(0, 600_000, 1, 1), f"{tmp_path}/csv")
    df = csv_files.read_csv(spark, f"{tmp_path}/csv", {"id": "bigint"})
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert sorted(values(partition_counts, "count", "task").values()) == [
        100_000,
        250_000,
        250_000,
    ]


def test_export_is_lossless_and_loadable_as_data_folder(spark, sample_dir, tmp_path):
    source_files_export(spark, sample_dir, str(tmp_path), datetime(2030, 1, 2, 3, 4))
    export = VersionedFolder(spark, f"{tmp_path}/source_files").current()
    metadata = json.loads(Path(export.path("metadata.json")).read_text())
    assert metadata["run_time"] == "2030-01-02T03:04:00"
    for name in tables.SOURCE_TABLES:
        original = tables.load(spark, sample_dir, name).replace("", None).toArrow()
        assert_same_rows(tables.load(spark, export.path(""), name).toArrow(), original)
        assert metadata["tables"][name]["row_count"] == original.num_rows


def test_csv_tables_are_read_by_header_name(spark, tmp_path):
    (tmp_path / "providers.csv").write_text(
        "fraud_type, PROVIDER_ID ,is_fraud,note\r\n\"['a', 'b']\",007,True,05\r\n"
    )
    (tmp_path / "network_edges.csv").write_text(
        "source,target,weight\n007,008,1.5\n008,007,2\n"
    )
    assert tables.load(spark, str(tmp_path), "providers").collect() == [
        (["a", "b"], "007", True, "05")
    ]
    edges = tables.load(spark, str(tmp_path), "network_edges").select(
        "edge_id", "source_id", "target_id", "weight"
    )
    assert sorted(edges.collect()) == [(1, "007", "008", 1.5), (2, "008", "007", 2)]


def test_claims_csv_is_splittable_and_exclusions_csv_is_multiline(spark, tmp_path):
    session = derive_session(spark, {"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "claims.csv").write_text("claim_id,units\n" + "1,2\n" * 1000)
    (tmp_path / "exclusions.csv").write_text(
        "record_id,address\n" + '1,"two\nlines"\n' * 1000
    )
    claims = tables.load(session, str(tmp_path), "claims")
    assert claims.rdd.getNumPartitions() > 3 and claims.collect() == [("1", 2)] * 1000
    assert (
        tables.load(session, str(tmp_path), "exclusions").collect()
        == [(1, "two\nlines")] * 1000
    )


def test_csv_row_numbers_follow_file_order_across_partitions(spark, tmp_path):
    session = derive_session(spark, {"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "network_edges.csv").write_text(
        "source,target\n" + "".join(f"{i},x\n" for i in range(1, 1001))
    )
    assert (
        csv_files.read_text_columns(
            session, f"{tmp_path}/network_edges.csv", False
        ).rdd.getNumPartitions()
        > 3
    )
    edges = tables.load(session, str(tmp_path), "network_edges")
    assert values(edges, "source_id", "edge_id") == {i: str(i) for i in range(1, 1001)}


def test_invalid_headers_and_missing_tables_raise(spark, tmp_path):
    (tmp_path / "list.csv").write_text("NPI,LASTNAME\n1,DOE\n")
    with pytest.raises(SchemaError, match="excldate"):
        tables.read_exclusion_list(spark, f"{tmp_path}/list.csv")
    with pytest.raises(SchemaError, match="header"):
        csv_files.read_csv(spark, f"{tmp_path}/list.csv", PATIENTS)
    with pytest.raises(FileNotFoundError, match="claims.parquet"):
        tables.load(spark, str(tmp_path), "claims")


def test_publish_bundle_is_atomic(spark, tmp_path):
    bundle_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_report(spark, bundle_dir, "a")
    publish_bundle(bundle_dir, {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="stopped"):
        publish_bundle(
            bundle_dir, {"a": spark.range(5), "b": make_failing_dataframe(spark)}
        )
    assert read_published_records(spark, tmp_path, "a") == [{"id": 0}]
    publish_bundle(bundle_dir, {"a": make_dataframe(spark, id=[7, None]).coalesce(1)})
    assert read_published_records(spark, tmp_path, "a") == [{"id": 7}, {"id": None}]


def test_conflicting_version_commit_raises(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    draft = folder.draft()
    concurrent_draft = folder.draft()
    folder.commit(concurrent_draft)
    with pytest.raises(FileExistsError):
        folder.commit(draft)


def test_keyed_table_keeps_latest_rows_after_compaction_and_failed_upsert(
    spark, tmp_path
):
    schema = {"id": "bigint", "value": "bigint"}

    def open_table():
        return KeyedTable(
            spark, str(tmp_path), schema, ["id"], journal_schema=schema, max_parts=2
        )

    expected = {}
    for step in range(4):
        batch_df = make_dataframe(spark, id=[step, step + 1], value=[step, step])
        open_table().upsert(batch_df, {"step": step}, entries=batch_df)
        expected |= {step: step, step + 1: step}
        assert values(open_table().read(), "value", "id") == expected

    with pytest.raises(Exception, match="stopped"):
        open_table().upsert(
            make_failing_dataframe(spark).selectExpr("id", "id AS value"),
            {"step": 99},
            entries=batch_df,
        )
    assert (open_table().progress, open_table().journal().count()) == ({"step": 3}, 8)
    assert values(
        open_table().rows_for(make_dataframe(spark, id=[1, 3, 3, 9])), "value", "id"
    ) == {1: 1, 3: 3}


@pytest.mark.overlapped
def test_small_batch_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    schema = {"id": "bigint", "value": "bigint"}
    keyed_table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], journal_schema=schema, max_parts=1
    )
    initial_df = make_dataframe(spark, id=range(200), value=[0] * 200)
    update_df = make_dataframe(spark, id=[7], value=[1])
    keyed_table.upsert(initial_df, entries=initial_df)
    files_before = set(keyed_table.read().inputFiles())
    assert len(files_before) == 8
    assert (
        len(keyed_table.rows_for(update_df).inputFiles())
        == len(keyed_table.not_in_journal(update_df).inputFiles())
        == 1
    )
    assert "LessThanOrEqual(id,7)" in physical_plan(
        keyed_table.rows_for(update_df), "formatted"
    )

    keyed_table.upsert(update_df)
    files_after = set(keyed_table.read().inputFiles())
    assert len(files_after - files_before) == len(files_before - files_after) == 1
    assert values(keyed_table.read(), "value", "id") == dict.fromkeys(range(200), 0) | {
        7: 1
    }


@pytest.fixture
def delivery_dir(tmp_path):
    noon = "2025-07-01 12:00:00"
    existing_claims = [
        {"claim_id": claim_id, "received_at": noon, "units": 1}
        for claim_id in ("untouched", "newer", "older", "tied")
    ]
    lines = [
        "claim_id,provider_id",
        claim_line(claim_id="newer", received_at="2025-07-02 00:00:00"),
        claim_line(claim_id="older", units="2"),
        claim_line(claim_id="tied", received_at=noon, units="9"),
        claim_line(claim_id="tied", received_at=noon, units="3"),
        claim_line(claim_id="fresh", units="4"),
        "",
        claim_line(claim_id="untouched", units="four"),
    ]
    delivery_rows = [
        {"line_id": i, "file_name": "july.csv", "raw_line": line}
        for i, line in enumerate(lines)
    ]
    return write_data_folder(
        tmp_path / "data", claims=existing_claims, claims_csv=delivery_rows
    )


def test_claims_csv_load_is_idempotent(spark, delivery_dir, tmp_path):
    for _ in range(2):
        claims_csv_load(spark, delivery_dir, str(tmp_path))
    assert read_report(spark, f"{tmp_path}/delivery", "accepted").count() == 5
    rejected_row = (
        7,
        "july.csv",
        claim_line(claim_id="untouched", units="four"),
        "value",
    )
    assert read_report(spark, f"{tmp_path}/delivery", "quarantine").collect() == [
        rejected_row
    ]


def test_claims_csv_load_reads_directory_of_raw_files(spark, tmp_path):
    (tmp_path / "claims_csv").mkdir()
    for file_name, claim_ids in {"b.csv": "YZ", "a.csv": "X"}.items():
        lines = [
            "claim_id,provider_id",
            *(claim_line(claim_id=claim_id) for claim_id in claim_ids),
        ]
        (tmp_path / "claims_csv" / file_name).write_text("\r\n".join(lines))
    assert values(claims_csv_load(spark, str(tmp_path)), "line_id", "claim_id") == {
        "X": 2,
        "Y": 4,
        "Z": 5,
    }


def test_claims_upsert_is_idempotent(spark, delivery_dir, tmp_path):
    merged = claims_upsert(spark, delivery_dir, str(tmp_path))
    assert {
        claim_id: (row.units, row.outcome)
        for claim_id, row in collect_by_key(merged, "claim_id").items()
    } == {
        "untouched": (1, "kept"),
        "newer": (None, "updated"),
        "older": (1, "kept"),
        "tied": (3, "updated"),
        "fresh": (4, "inserted"),
    }
    rerun_result = claims_upsert(spark, delivery_dir, str(tmp_path))
    assert_same_rows(
        rerun_result.drop("outcome").toArrow(), merged.drop("outcome").toArrow()
    )


@pytest.mark.overlapped
@pytest.mark.parametrize("copies", [1, 20], ids=["few copies", "hot ids"])
def test_claims_upsert_deduplicates_existing_claims_including_null_ids(
    crowded, tmp_path, copies
):
    versions = [("a", 2), ("a", 4), (None, 1), (None, 2)] * copies + [
        ("b", 3),
        ("b", None),
        ("c", 1),
        ("d", None),
    ]
    existing_claims = [
        {"claim_id": claim_id, "received_at": day and f"2024-01-0{day}", "units": day}
        for claim_id, day in versions
    ]
    delivery_rows = [
        {
            "line_id": 1,
            "file_name": "july.csv",
            "raw_line": claim_line(claim_id="c", units="9"),
        }
    ]
    merged = claims_upsert(
        crowded,
        write_data_folder(tmp_path, claims=existing_claims, claims_csv=delivery_rows),
    )
    assert {
        claim_id: (row.units, row.outcome)
        for claim_id, row in collect_by_key(merged, "claim_id").items()
    } == {
        "a": (4, "kept"),
        "b": (3, "kept"),
        "c": (9, "updated"),
        "d": (None, "kept"),
        None: (2, "kept"),
    }
