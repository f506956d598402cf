"""Tests that streaming output is independent of arrival order, batch size, restarts and replays."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimrisk.plans import streams, streams_sql
from claimrisk.sources.keyed_table import KeyedTable
from claimrisk.sources.tables import load
from claimrisk.sources.versions import VersionedFolder
from claimrisk.streaming import totals
from claimrisk.streaming.feeds import claim_stream
from claimrisk.streaming.refresh import ProviderVolumes
from tests.support import (
    arrow_table,
    assert_same_rows,
    write_data_folder,
    collect_by_key,
    connect_duckdb,
    table,
)

TABLE_JOBS = [
    streams.stream_claims_intake,
    streams.stream_provider_features,
    streams.stream_monthly_claims,
    streams.stream_exclusion_screen,
]


@pytest.fixture
def arrive(odd_dir, tmp_path):
    """Return a function that writes the next third of the shuffled claims to ``tmp_path``."""
    claims = pq.read_table(f"{odd_dir}/claims.parquet")
    shuffled_indices = random.Random(1).sample(range(len(claims)), len(claims))
    batch_ids = iter(range(3))
    shutil.copy(f"{odd_dir}/exclusions.parquet", tmp_path)
    (tmp_path / "claims.parquet").mkdir()

    def write_next_batch():
        batch_id = next(batch_ids)
        pq.write_table(
            claims.take(shuffled_indices[batch_id::3]),
            tmp_path / "claims.parquet" / f"{batch_id}.parquet",
        )

    return write_next_batch


def assert_matches_batch_result(job, result, data_dir):
    expected = connect_duckdb(data_dir).sql(getattr(streams_sql, job.__name__.upper()))
    assert_same_rows(result.toArrow(), expected.to_arrow_table())


def stop_after_next_commit(patch, root_dir):
    original_commit = VersionedFolder.commit

    def commit_then_fail(self, draft, **kwargs):
        committed = original_commit(self, draft, **kwargs)
        if self.root.startswith(str(root_dir)):
            raise RuntimeError("stopped")
        return committed

    patch.setattr(VersionedFolder, "commit", commit_then_fail)


@pytest.mark.parametrize("job", TABLE_JOBS, ids=lambda job: job.__name__)
def test_replayed_batch_is_applied_exactly_once(
    spark, job, arrive, tmp_path, monkeypatch
):
    job_dirs = (str(tmp_path), f"{tmp_path}/out")
    arrive()
    job(spark, *job_dirs)
    arrive()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        stop_after_next_commit(patch, tmp_path)
        job(spark, *job_dirs)
    arrive()
    assert_matches_batch_result(job, job(spark, *job_dirs), str(tmp_path))


@pytest.mark.overlapped
@pytest.mark.parametrize("copies", [1, 20], ids=["few copies", "hot ids"])
def test_intake_counts_distinct_versions_with_nulls_and_duplicates(
    crowded, tmp_path, copies
):
    (tmp_path / "claims.parquet").mkdir()

    def ingest_batch(batch_name, versions):
        rows = [
            {
                "claim_id": claim_id,
                "received_at": day and f"2024-01-0{day}",
                "units": day,
            }
            for claim_id, day in versions
        ]
        pq.write_table(
            arrow_table("claims", rows),
            tmp_path / "claims.parquet" / f"{batch_name}.parquet",
        )
        current_claims = streams.stream_claims_intake(
            crowded, str(tmp_path), f"{tmp_path}/out"
        )
        result_rows = current_claims.selectExpr(
            "claim_id", "units", "day(first_received_at)", "version_count"
        ).collect()
        return sorted(map(tuple, result_rows), key=repr)

    assert ingest_batch("empty", []) == []
    first_batch = [("a", 2), ("a", 4), (None, 1), (None, 2)] * copies + [
        ("b", 3),
        ("c", 5),
        ("c", None),
        ("undated", None),
    ]
    unchanged_rows = [
        ("b", 3, 3, 1),
        ("c", 5, 5, 2),
        (None, 2, 1, 2),
        (None, None, None, 1),
    ]
    assert ingest_batch("first", first_batch) == [("a", 4, 2, 2), *unchanged_rows]
    assert ingest_batch("late", [("a", 1), ("a", 2), ("b", 3)] * copies) == [
        ("a", 4, 1, 3),
        *unchanged_rows,
    ]


def test_existing_table_rejects_writes_from_new_checkpoint(spark, arrive, tmp_path):
    arrive()
    streams.stream_monthly_claims(spark, str(tmp_path), f"{tmp_path}/out")
    shutil.copytree(
        tmp_path / "out/monthly_claims/table",
        tmp_path / "restored/monthly_claims/table",
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        streams.stream_monthly_claims(spark, str(tmp_path), f"{tmp_path}/restored")


def test_alerts_are_deduplicated_across_runs(spark, arrive, tmp_path):
    job = streams.stream_exclusion_screen
    for _ in range(3):
        arrive()
        alerts = job(spark, str(tmp_path), f"{tmp_path}/out")
        assert_matches_batch_result(job, alerts, str(tmp_path))
    assert not alerts.isEmpty()


def test_running_query_processes_backlog_in_bounded_batches(spark, arrive, tmp_path):
    arrive()
    arrive()
    claims = claim_stream(spark, f"{tmp_path}/claims.parquet", max_batch_bytes=1)
    output_dir = f"{tmp_path}/out"
    query = totals.start_monthly_totals_stream(claims, output_dir, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        "rocksdbCommitFlushLatency"
        in query.recentProgress[0].stateOperators[0].customMetrics
    )
    totals_table = totals.get_monthly_totals_table(spark, output_dir)
    assert totals_table.progress["batch"] == 1
    assert_matches_batch_result(
        streams.stream_monthly_claims, totals_table.read(), str(tmp_path)
    )


def version(claim_id, month, provider_id, patient_id, billed_amount):
    key = {"claim_id": claim_id, "received_at": f"2024-{month:02d}-01 00:00:00"}
    return {
        **key,
        "provider_id": provider_id,
        "patient_id": patient_id,
        "billed_amount": billed_amount,
    }


JANUARY = [
    version("1", 1, "A", "P", 900),
    version("2", 1, "A", "Q", 50),
    version("3", 1, "B", "P", 7),
]
FEBRUARY = [
    version("1", 2, "C", "P", -5),
    version("3", 2, None, "P", 7),
    version("4", 2, "A", "Q", 10),
]


def figures(volumes):
    metrics_df = volumes.read().select(
        "provider_id", "total_claims", "unique_patients", "total_billed", "max_billed"
    )
    return {
        provider_id: row[1:]
        for provider_id, row in collect_by_key(metrics_df, "provider_id").items()
    }


def test_corrections_retract_earlier_versions(spark, tmp_path):
    volumes = ProviderVolumes(spark, str(tmp_path))
    volumes.apply("january", table(spark, "claims", JANUARY))
    assert figures(volumes) == {"A": (2, 2, 950, 900), "B": (1, 1, 7, 7)}
    volumes.apply("february", table(spark, "claims", FEBRUARY * 2))
    corrected_metrics = {"A": (2, 1, 60, 50), "C": (1, 1, -5, -5)}
    assert figures(volumes) == corrected_metrics

    volumes.apply("february", table(spark, "claims", [version("5", 2, "D", "P", 1)]))
    volumes.apply("resent", table(spark, "claims", JANUARY + FEBRUARY))
    assert figures(volumes) == corrected_metrics and volumes.applied == [
        "january",
        "february",
        "resent",
    ]


def test_backfill_looks_up_existing_rows_once_and_commits_each_month(
    spark, tmp_path, monkeypatch
):
    original_rows_for = KeyedTable.rows_for
    lookup_calls = []
    monkeypatch.setattr(
        KeyedTable,
        "rows_for",
        lambda *args: lookup_calls.append(args) or original_rows_for(*args),
    )
    volumes = ProviderVolumes(spark, str(tmp_path))
    volumes.apply_by_month(
        table(spark, "claims", [*JANUARY, *FEBRUARY, version("5", 3, "A", "R", 20)])
    )
    assert figures(volumes) == {"A": (3, 2, 80, 50), "C": (1, 1, -5, -5)}
    assert (
        len(lookup_calls),
        VersionedFolder(spark, str(tmp_path)).current().number,
    ) == (1, 3)


def test_refresh_resumes_from_first_unapplied_month(spark, tmp_path, monkeypatch):
    claims = table(spark, "claims", FEBRUARY + JANUARY)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        stop_after_next_commit(patch, tmp_path)
        ProviderVolumes(spark, str(tmp_path)).apply_by_month(claims)
    volumes = ProviderVolumes(spark, str(tmp_path))
    assert volumes.applied == ["2024-01-01"]
    volumes.apply_by_month(claims)
    assert volumes.applied == ["2024-01-01", "2024-02-01"] and figures(volumes)[
        "A"
    ] == (2, 1, 60, 50)


@pytest.mark.overlapped
def test_refresh_reprocesses_incomplete_month(spark, tmp_path):
    def run_refresh(*dated_amounts):
        rows = [
            {
                "claim_id": day,
                "received_at": f"{day} 00:00:00",
                "provider_id": "A",
                "billed_amount": billed_amount,
            }
            for day, billed_amount in dated_amounts
        ]
        row = streams.incremental_feature_refresh(
            spark, write_data_folder(tmp_path, claims=rows), str(tmp_path)
        ).first()
        commit_count = (
            VersionedFolder(spark, f"{tmp_path}/provider_volumes").current().number
        )
        return row.total_claims, row.total_billed, commit_count

    assert run_refresh(("2024-01-05", 10)) == (1, 10, 1)
    for _ in range(2):
        assert run_refresh(
            ("2024-01-05", 10), ("2024-01-25", 500), ("2024-02-02", 1)
        ) == (3, 511, 3)


@pytest.mark.overlapped
def test_incremental_refresh_with_corrections_matches_full_recompute(spark, tmp_path):
    rng = random.Random(2)
    versions = [
        version(
            str(claim_id),
            month,
            rng.choice([*"ABC", None]),
            rng.choice("PQRS"),
            rng.randrange(-9, 99),
        )
        for claim_id in range(25)
        for month in rng.sample(range(1, 8), 3)
    ]
    volumes = ProviderVolumes(spark, f"{tmp_path}/volumes")
    for cutoff in ("2024-03", "2024-06", "2024-08"):
        snapshot_dir = write_data_folder(
            tmp_path / cutoff,
            claims=[row for row in versions if row["received_at"] < cutoff],
        )
        volumes.apply_by_month(load(spark, snapshot_dir, "claims"))
        assert_matches_batch_result(
            streams.incremental_feature_refresh, volumes.read(), snapshot_dir
        )
