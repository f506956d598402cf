"""Tests for the physical plan properties that matter at scale, such as column pruning, pushdown and shuffle counts."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from claimrisk.operators import features, intervals, joins, utilization
from claimrisk.operators.graph import core, paths
from claimrisk.operators.graph.messages import Arcs, create_loop_session
from claimrisk.plans.catalog import discover_jobs
from claimrisk.runtime import scratch
from claimrisk.runtime.sessions import derive_session, bind_to_session
from claimrisk.sources.deliveries import parse_claim_lines
from claimrisk.sources.tables import load
from claimrisk.sources.utilization_files import parse_utilization_lines
from tests.support import make_dataframe, physical_plan


def get_scanned_columns(df):
    """Return the set of columns read by each Parquet scan."""
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", physical_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]


def get_executed_operators(df):
    """Return the operator names in the executed plan, excluding the plans behind cached relations."""

    def get_node_names(node):
        children = node.children()
        return [
            node.nodeName(),
            *(
                name
                for index in range(children.size())
                for name in get_node_names(children.apply(index))
            ),
        ]

    return get_node_names(df._jdf.queryExecution().executedPlan())


def test_all_features_use_one_wide_and_one_narrow_scan(spark, tiny_dir):
    wide_scan, narrow_scan = get_scanned_columns(
        features.compute_claim_features(load(spark, tiny_dir, "claims"))
    )
    assert wide_scan == {"provider_id", *features.ALL_FEATURES.reads} - {"patient_id"}
    assert narrow_scan == {"provider_id", "patient_id", "patient_state"}


def test_unused_features_are_not_computed(spark, tiny_dir):
    assert get_scanned_columns(
        discover_jobs()["top_markup_providers"](spark, tiny_dir)
    ) == [
        {"provider_id", "provider_name"},
        {"provider_id", "billed_amount", "allowed_amount", "is_weekend"},
    ]


def test_salted_joins_preserve_column_pruning(crowded, tiny_dir):
    common_columns = {
        "claim_id",
        "received_at",
        "provider_id",
        "patient_id",
        "service_date",
        "service_hour",
        "hcpcs_code",
    }
    anomaly_columns = {
        "day_of_week",
        "is_weekend",
        "units",
        "billed_amount",
        "place_of_service",
        "is_school_age",
    }
    for name, required_columns in {
        "claim_calendar_flags": common_columns,
        "plant_claim_anomalies": common_columns | anomaly_columns,
    }.items():
        result_df = discover_jobs()[name](crowded, tiny_dir)
        assert (
            joins.SALT_COLUMN in physical_plan(result_df)
            and get_scanned_columns(result_df)[0] == required_columns
        )


def test_rollup_scans_lines_once_without_counting_keys(crowded, tiny_dir):
    lines_df, exclusions_df = (
        load(crowded, tiny_dir, name) for name in ("utilization", "exclusions")
    )
    fail_on_read_df = lines_df.where(
        "raise_error(concat('read too early: ', line_id)) IS NULL"
    )
    scans = get_scanned_columns(
        utilization.build_practitioner_profiles(
            utilization.filter_therapy_lines(fail_on_read_df), exclusions_df
        )
    )
    assert ["line_id" in scan for scan in scans] == [True, False]


def test_code_filter_is_pushed_down(spark, tiny_dir):
    plan = physical_plan(
        utilization.filter_therapy_lines(load(spark, tiny_dir, "utilization")),
        "formatted",
    )
    assert "PushedFilters: [In(hcpcs_cd" in plan


def test_raw_lines_are_split_once(spark, tiny_dir):
    for parse, name in (
        (parse_claim_lines, "claims_csv"),
        (parse_utilization_lines, "utilization_csv"),
    ):
        assert (
            physical_plan(parse(load(spark, tiny_dir, name)), "formatted").count(
                "regexp_extract_all"
            )
            == 1
        )


@pytest.mark.parametrize(
    "name",
    [
        "enrich_claims",
        "claims_validation",
        "network_summary",
        "utilization_summary",
        "plant_ring_edges",
    ],
)
def test_no_cross_joins_or_python_udfs(spark, tiny_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow",
        physical_plan(discover_jobs()[name](spark, tiny_dir)),
    )


def test_only_intervals_near_another_label_are_split_into_cells(crowded, monkeypatch):
    original_cells = intervals._cells
    split_starts = set()

    def spy_cells(levelled_df, by_role):
        if "room" in levelled_df.columns:
            split_starts.update(row.start for row in levelled_df.collect())
        return original_cells(levelled_df, by_role)

    monkeypatch.setattr(intervals, "_cells", spy_cells)
    disjoint_rows = [
        ("r", "xy"[day % 2], 24 * day, 24 * day + 3) for day in range(1, 50)
    ]
    rows = [*disjoint_rows, ("r", "x", -1, 2), ("r", "y", 1, 3), ("r", "y", 1, 3)]
    bookings_df = make_dataframe(
        crowded, **dict(zip(["room", "label", "start", "stop"], zip(*rows)))
    )
    overlaps = intervals.find_cross_label_overlaps(
        bookings_df, "room", "label"
    ).collect()
    assert sorted(overlaps) == [("r", "x", -1, 2, 2, 1), ("r", "y", 1, 3, 1, 1)]
    assert split_starts == {-1, 1}


@pytest.mark.parametrize("name", ["stream_claims_intake", "claims_upsert"])
def test_writing_claims_shuffles_and_sorts_full_rows_once(
    spark, tiny_dir, tmp_path, monkeypatch, name
):
    original_parquet = DataFrameWriter.parquet
    plans = {}

    def spy_parquet(writer, path, **options):
        if path.startswith(str(tmp_path)):
            plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    discover_jobs()[name](spark, tiny_dir, str(tmp_path))
    (output_dir,) = tmp_path.glob("**/v000001-*/rows")
    assert re.findall(r"\b(Exchange|Sort) ", plans[str(output_dir)]) == [
        "Sort",
        "Exchange",
    ]
    ids_per_file = [
        pq.read_table(file)["claim_id"].to_pylist()
        for file in output_dir.glob("*/*.parquet")
    ]
    assert len(ids_per_file) == 8 and all(ids == sorted(ids) for ids in ids_per_file)


def test_graph_superstep_shuffles_only_messages(spark, tiny_dir):
    edges_df = bind_to_session(
        core.deduplicate_edges(load(spark, tiny_dir, "network_edges")),
        create_loop_session(spark, 1000),
    )
    with scratch.TemporaryTables(spark) as temp_tables:
        arcs = Arcs.of(core.to_directed_arcs(edges_df), 1000).pinned(temp_tables)
        state_df = temp_tables.checkpoint(arcs.rows.groupBy("id").count())
        assert (
            get_executed_operators(
                arcs.send(state_df).groupBy("neighbour").sum()
            ).count("Exchange")
            == 1
        )


def test_shortest_path_search_does_not_reshuffle_arcs(spark, tiny_dir):
    edges_df = core.deduplicate_edges(load(spark, tiny_dir, "network_edges"))
    with scratch.TemporaryTables(spark) as temp_tables:
        arcs = paths.ShortestPathSearch.over(
            edges_df, edges_df.selectExpr("src AS id"), 1, temp_tables
        ).arcs
        operators = get_executed_operators(arcs.rows.groupBy("id").count())
        assert "InMemoryTableScan" in operators and "Exchange" not in operators


def test_each_superstep_reads_cached_arcs_and_shuffles_once(spark, tiny_dir):
    edges_df = bind_to_session(
        core.deduplicate_edges(load(spark, tiny_dir, "network_edges")),
        create_loop_session(spark, 1000),
    )
    with scratch.TemporaryTables(spark) as temp_tables:
        arcs = Arcs.of(core.to_directed_arcs(edges_df), 1000).pinned(temp_tables)
        states = [temp_tables.store(arcs.rows.select("id").distinct())]
        for _ in range(3):
            states.append(
                arcs.send(states[-1]).selectExpr("neighbour AS id").distinct()
            )
        assert get_executed_operators(states[-1]).count("InMemoryTableScan") == 3
        assert (
            get_executed_operators(joins.union_by_name(states[1:])).count("Exchange")
            == 1 + 3
        )


def test_derived_sessions_inherit_config_without_changing_the_parent(spark):
    parent = derive_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    child = create_loop_session(parent, 10**10)
    assert child.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (parent, child)
    ] == ["8", "5000"]
