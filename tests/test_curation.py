"""Tests for the exclusion list, utilization data and their published bundles. All names and IDs are fictitious."""

from datetime import date
from pathlib import Path

import pytest

from claimrisk.operators import exclusions, utilization
from claimrisk.plans.utilization import (
    curation_run,
    flag_excluded,
    utilization_curation,
)
from claimrisk.sources.tables import load
from claimrisk.sources.utilization_files import extract_utilization
from claimrisk.sources.versions import VersionedFolder
from tests.odd_tables import utilization_line
from tests.support import (
    write_data_folder,
    make_dataframe,
    collect_by_key,
    read_published_records,
    table,
    values,
)

LINE_COLUMNS = (
    "rndrng_npi",
    "data_year",
    "hcpcs_cd",
    "tot_srvcs",
    "tot_benes",
    "avg_sbmtd_chrg",
    "avg_mdcr_pymt_amt",
)
LINES = [
    {"line_id": line_id, **dict(zip(LINE_COLUMNS, line.split()))}
    for line_id, line in enumerate(
        [
            "N1 2022 97151 70 40 30 20.01",
            "N1 2023 97151 20.9 10 40 30",
            "N2 2019 97151 50 n/a 200 50",
            "N3 2023 97156 28 21 61 17.50",
            "N3 2023 99213 99 99 99 99",
        ]
    )
]


def records(spark, *rows):
    return table(
        spark,
        "exclusions",
        ({"record_id": record_id, **row} for record_id, row in enumerate(rows)),
    )


def test_keywords_match_across_fields_and_as_substrings(spark):
    exclusions_df = records(
        spark,
        {"specialty": "mental", "general": "health"},
        {"specialty": "DATABASE ADMIN"},
        {"general": "Clinic"},
        {},
    )
    flags_df = (
        exclusions.with_specialty_flags(exclusions_df)
        .orderBy("record_id")
        .select("is_therapy_related", "is_healthcare_provider")
    )
    assert flags_df.collect() == [
        (True, True),
        (True, True),
        (False, True),
        (False, False),
    ]


def test_provider_names_skip_missing_parts(spark):
    exclusions_df = records(
        spark,
        {"firstname": " ALEX", "lastname": "DOE\t", "busname": " "},
        {"busname": "B" * 60, "midname": " "},
        {"lastname": "ROE", "busname": "ROE LLC"},
        {},
    )
    assert exclusions.to_provider_profiles(exclusions_df).orderBy("record_id").select(
        "provider_name", "entity_type"
    ).collect() == [
        ("ALEX DOE", "Individual"),
        ("B" * 50, "Organization"),
        ("ROE", "Organization"),
        ("Unknown", "Individual"),
    ]


def test_flag_excluded_trims_both_join_keys_and_does_not_duplicate_rows(spark):
    exclusions_df = records(spark, {"npi": "1"}, {"npi": " 1 "}, {"npi": " "}, {})
    flagged_df = exclusions.flag_excluded(
        make_dataframe(spark, npi=["1\t", "01", "", None]),
        exclusions_df,
        "npi",
        row_key="npi",
    )
    assert values(flagged_df, "is_excluded", "npi") == {
        "1\t": True,
        "01": False,
        "": False,
        None: False,
    }


def test_utilization_reports(spark):
    lines_df = utilization.filter_therapy_lines(table(spark, "utilization", LINES))
    assert collect_by_key(utilization.by_code(lines_df), "hcpcs_code")["97151"][
        1:
    ] == pytest.approx((2, 140, 50, 90, 100.01 / 3))
    assert values(utilization.breakdowns(lines_df), "total_services", "group_key") == {
        "2019": 50,
        "2022": 70,
        "2023": 48,
    }
    assert utilization.summary(lines_df, records(spark, {"npi": "N3"})).first() == (
        4,
        3,
        1,
        "2019,2022,2023",
        3,
    )


def test_missing_columns_are_skipped(spark):
    lines_df = utilization.filter_therapy_lines(
        table(spark, "utilization", LINES).drop("data_year", "tot_bene_day_srvcs")
    )
    assert "tot_bene_day_srvcs" not in lines_df.columns
    assert utilization.breakdowns(lines_df).isEmpty()


def test_bundle_publishes_without_exclusion_list_and_is_replaced_by_empty_bundle(
    spark, tmp_path
):
    data_dir = write_data_folder(tmp_path / "data", utilization=LINES)
    bundle_dir = tmp_path / "utilization"
    assert not any(
        values(flag_excluded(spark, data_dir), "is_excluded", "line_id").values()
    )
    utilization_curation(spark, data_dir, str(tmp_path))
    assert [
        row["risk_level"]
        for row in read_published_records(spark, bundle_dir, "providers")
    ] == ["Low"] * 3
    assert {
        row["avg_payment"]
        for row in read_published_records(spark, bundle_dir, "by_code")
    } == {33.34, 17.5}

    utilization_curation(
        spark,
        write_data_folder(tmp_path / "other", utilization=LINES[-1:]),
        str(tmp_path),
    )
    assert read_published_records(spark, bundle_dir, "providers") == []
    assert read_published_records(spark, bundle_dir, "summary")[0]["total_records"] == 0


def test_curation_run_publishes_an_index_and_reuses_its_extract(
    spark, tiny_dir, tmp_path
):
    first_result = curation_run(
        spark, tiny_dir, str(tmp_path), date(2030, 1, 1)
    ).collect()
    assert (
        curation_run(spark, tiny_dir, str(tmp_path), date(2030, 1, 2)).collect()
        == first_result
    )
    assert (
        VersionedFolder(spark, f"{tmp_path}/utilization_extract").current().number == 1
    )
    assert (
        read_published_records(spark, tmp_path / "exclusions", "summary")[0][
            "last_updated"
        ]
        == "2030-01-02"
    )
    index = read_published_records(spark, tmp_path / "index", "datasets")
    assert len(index) == 8 and all(
        Path(entry["path"], "_SUCCESS").exists() for entry in index
    )


@pytest.fixture
def yearly_files(tmp_path):
    (tmp_path / "utilization_csv").mkdir()
    paths = {}
    for year, codes in {
        "2020": ["97151", "99213", "97158"],
        "2019": ["97153"],
        "2021": ["99213"],
    }.items():
        paths[year] = str(tmp_path / "utilization_csv" / f"{year}.csv")
        Path(paths[year]).write_text(
            "\n".join(["header", *map(utilization_line, codes)])
        )
    return paths


def test_extract_from_yearly_files(spark, yearly_files, tmp_path):
    def run_extract(**options):
        return extract_utilization(
            load(spark, str(tmp_path), "utilization_csv"),
            f"{tmp_path}/extract",
            **options,
        )

    first_extract = run_extract()
    ordered_rows = (
        first_extract.lines.orderBy("line_id").select("data_year", "hcpcs_cd").collect()
    )
    assert ordered_rows == [("2019", "97153"), ("2020", "97151"), ("2020", "97158")]
    assert (first_extract.scanned, first_extract.kept) == (
        {"2019": 2, "2020": 4, "2021": 2},
        {"2019": 1, "2020": 2, "2021": 0},
    )
    assert run_extract().reused and not first_extract.reused

    Path(yearly_files["2021"]).write_text(utilization_line("97155"))
    assert run_extract().kept["2021"] == 1
    assert run_extract(years=["2019"]).kept == {"2019": 1}


def test_extract_reads_each_raw_line_once(spark, tiny_dir, tmp_path):
    lines_df = load(spark, tiny_dir, "utilization_csv")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    extract = extract_utilization(
        lines_df.mapInArrow(count_rows, lines_df.schema), str(tmp_path)
    )
    assert rows_read.value == sum(extract.scanned.values()) == lines_df.count()


def test_extract_is_not_published_when_a_year_is_missing(spark, tiny_dir, tmp_path):
    lines_df = load(spark, tiny_dir, "utilization_csv")
    with pytest.raises(FileNotFoundError, match="1999"):
        extract_utilization(lines_df, str(tmp_path), years=["2019", "1999"])
    assert not extract_utilization(lines_df, str(tmp_path), years=["2019"]).reused
