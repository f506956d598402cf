"""Small test cases with hand-computed expected results. All names, IDs and amounts are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from claimrisk.plans import claims, communities, exclusions, features, utilization
from claimrisk.sources.versions import VersionedFolder
from tests.odd_tables import utilization_line
from tests.support import (
    write_data_folder,
    collect_by_key,
    read_published_records,
    values,
)

pytestmark = pytest.mark.overlapped

EARLY = "2024-04-01 00:00:00"
LATE = "2024-05-01 00:00:00"


def records(columns, *rows):
    """Build row dicts from space-separated column names. Omitted trailing values load as null."""
    return [dict(zip(columns.split(), row)) for row in rows]


def collect_sorted_rows(df, *drop_columns):
    return sorted(
        map(tuple, df.drop(*drop_columns).collect()),
        key=lambda row: [str(value) for value in row],
    )


FEES = records(
    "hcpcs_code description rate unit_minutes code_level",
    ("97151", "Assessment", "31.25", 15, "analyst"),
)
ENTITY_TABLES = {
    "providers": records(
        "provider_id state credential is_fraud fraud_ring_id fraud_type",
        ("A", "TX", "RBT", True, 7, ["upcoding", None, "phantom_billing"]),
        ("B", "tx", "BCBA", False, -1),
        ("C", None, "rbt", False, -1),
        ("D", None, "BCBA-D", False, -1),
    ),
    "patients": records(
        "patient_id state age diagnosis_code severity_level is_school_age gender",
        ("P", "TX", 18, "F84.0", 2, False, "M"),
        ("Q", "TX", 19, None, 1, True, "f"),
    ),
    "fee_schedule": FEES,
}
SUBMISSION_ROWS = records(
    "claim_id provider_id patient_id service_date service_hour hcpcs_code units",
    ("1", "A", "P", "2024-02-29", 14, "97151", -3),
    ("2", "B", "Q", "2024-03-02", 8, "97151 ", 4),
    ("3", "nobody", None, "2023-02-29", 9, "97151", None),
)


def test_claim_calendar_flags(spark, tmp_path):
    flags = claims.claim_calendar_flags(
        spark, write_data_folder(tmp_path, submissions=SUBMISSION_ROWS, **ENTITY_TABLES)
    )
    assert collect_sorted_rows(flags, "received_at") == [
        ("1", date(2024, 2, 29), 2, 3, False, True, True, True, False),
        ("2", date(2024, 3, 2), 3, 5, True, False, False, False, True),
        ("3", None, None, None, None, False, False, True, True),
    ]


def test_enrich_and_price_claims(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, submissions=SUBMISSION_ROWS, **ENTITY_TABLES)
    assert collect_sorted_rows(
        claims.enrich_claims(spark, data_dir), "received_at"
    ) == [
        (
            "1",
            "A",
            "P",
            "TX",
            "RBT",
            True,
            7,
            "upcoding,phantom_billing",
            "TX",
            18,
            "F84.0",
            2,
            False,
        ),
        ("2", "B", "Q", "tx", "BCBA", False, -1, "", "TX", 19, None, 1, True),
        ("3", "nobody", *[None] * 11),
    ]
    assert collect_sorted_rows(
        claims.price_claims(spark, data_dir), "received_at", "billed_amount"
    ) == [
        (
            "1",
            "97151",
            -3,
            "Assessment",
            "analyst",
            Decimal("31.25"),
            Decimal("-93.75"),
        ),
        ("2", "97151 ", 4, None, None, None, None),
        ("3", "97151", None, "Assessment", "analyst", Decimal("31.25"), None),
    ]


def test_claims_validation_code_shares_and_dataset_profile(spark, tmp_path):
    valid_fields = ("A", "P", "97151", "2024-03-02", 5, True, 1, 1, 1)
    claim_rows = records(
        "claim_id received_at provider_id patient_id hcpcs_code service_date day_of_week is_weekend"
        " billed_amount allowed_amount payment_amount is_fraud",
        ("1", EARLY, *valid_fields, True),
        ("1", EARLY, *valid_fields, True),
        ("1", LATE, *valid_fields),
        ("2", EARLY, "a", "P", "97153", "2024-03-02", 4, False, 1, 1, None),
        ("3", EARLY, None, "X", None, None, 4, False),
    )
    edge_rows = records(
        "edge_id source_id target_id is_fraud_edge", (1, "A", "B", True), (2, "A", "B")
    )
    data_dir = write_data_folder(
        tmp_path, claims=claim_rows, network_edges=edge_rows, **ENTITY_TABLES
    )
    assert collect_sorted_rows(claims.claims_validation(spark, data_dir)) == [
        ("missing_amount", 2, 5, 0.4),
        ("missing_date", 1, 5, 0.2),
        ("repeated_row", 1, 5, 0.2),
        ("stale_weekday", 1, 5, 0.2),
        ("superseded_version", 1, 5, 0.2),
        ("unknown_code", 2, 5, 0.4),
        ("unknown_patient", 1, 5, 0.2),
        ("unknown_provider", 2, 5, 0.4),
        ("wrong_weekend", 1, 5, 0.2),
    ]
    expected_shares = [
        ("97151", 3, 75, 0, 100),
        ("97153", 1, 25, 75, pytest.approx(100 / 3)),
    ]
    assert collect_sorted_rows(claims.code_shares(spark, data_dir)) == expected_shares
    assert collect_sorted_rows(claims.dataset_profile(spark, data_dir)) == [
        ("claims", "fraud_count", 2),
        ("claims", "fraud_rate", 0.4),
        ("claims", "row_count", 5),
        ("network_edges", "fraud_count", 1),
        ("network_edges", "row_count", 2),
        ("patients", "female_share", 0),
        ("patients", "male_share", 0.5),
        ("patients", "row_count", 2),
        ("patients", "school_age_count", 1),
        ("providers", "fraud_count", 1),
        ("providers", "fraud_rate", 0.25),
        ("providers", "rings", 1),
        ("providers", "row_count", 4),
    ]


def test_class_weights(spark, tmp_path):
    weights = collect_sorted_rows(
        features.class_weights(spark, write_data_folder(tmp_path, **ENTITY_TABLES))
    )
    assert weights == [
        ("A", True, 3, 2),
        *((provider_id, False, 1, pytest.approx(2 / 3)) for provider_id in "BCD"),
    ]


def test_excessive_weekly_hours(spark, tmp_path):
    claim_rows = records(
        "claim_id received_at patient_id service_date hcpcs_code units provider_id billed_amount",
        ("1", EARLY, "P", "2024-03-04", "97151", 100, "A", 10),
        ("2", EARLY, "P", "2024-03-10", "97151", 61),
        ("3", EARLY, "P", "2024-03-11", "97151", 160, "A"),
        ("4", EARLY, "P", "2024-03-12", "00000", 999, "A"),
        ("5", EARLY, "Q", "2024-03-04", "97151", 999, "A"),
        ("5", LATE, "Q", "2024-03-04", "97151", 9, "A"),
    )
    flagged_weeks = claims.excessive_weekly_hours(
        spark, write_data_folder(tmp_path, claims=claim_rows, **ENTITY_TABLES)
    )
    assert collect_sorted_rows(flagged_weeks) == [
        ("P", date(2024, 3, 4), 40.25, 2, 1, 10)
    ]


def test_unsupervised_credential_billing(spark, tmp_path):
    claim_rows = records(
        "claim_id received_at provider_id patient_id service_date hcpcs_code billed_amount payment_amount",
        ("supervised", EARLY, "A", "P", "2024-03-04", "97155", 1000, 1000),
        ("analyst", EARLY, "B", "P", "2024-03-04", None),
        ("second analyst", EARLY, "D", "P", "2024-03-04", "97151"),
        ("next day", EARLY, "A", "P", "2024-03-05", "97156", 100, 80),
        ("withdrawn", EARLY, "B", "P", "2024-03-05", "97151"),
        ("withdrawn", LATE, "B", None, "2024-03-05", "97151"),
        ("no patient", EARLY, "A", None, "2024-03-05", "97151", -30, None),
        ("own level", EARLY, "A", "Q", "2024-03-05", "97153", 1000, 1000),
        ("no technician", EARLY, "C", "Q", "2024-03-05", "97151", 1000, 1000),
    )
    result = claims.unsupervised_credential_billing(
        spark, write_data_folder(tmp_path, claims=claim_rows, **ENTITY_TABLES)
    )
    assert collect_sorted_rows(result) == [("A", 4, 3, 2, 70, 80)]


EXCLUSION_ROWS = records(
    "record_id npi lastname specialty state excltype excldate",
    (1, " N1", "DOE", "Speech ", "TX", "1128a3", "20200301"),
    (2, "N1", "DOE", "Speech", "tx", "1128A3", "20200230"),
    (3, "N2", "ROE", "AUTISM", "TX", "1128b14", "20200301"),
    (4, " ", "POE", "NURSING", None, None, "20140101"),
    (5, None, "MOE", None, "CA", "1128b4", "20210101"),
)
FELONY = "Conviction - Healthcare Fraud Felony"
LOAN = "Default on Student Loan"


def test_exclusion_reasons_summary_and_recent_exclusions(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, exclusions=EXCLUSION_ROWS)
    reasons = values(
        exclusions.exclusion_reasons(spark, data_dir), "reason", "record_id"
    )
    assert reasons == {
        1: FELONY,
        2: "Other",
        3: LOAN,
        4: "Other",
        5: "License Revocation/Suspension",
    }
    assert collect_sorted_rows(exclusions.exclusion_summary(spark, data_dir)) == [
        (5, 3, 4, "2014-2021", 3)
    ]
    recent_df = exclusions.recent_exclusions(spark, data_dir)
    assert collect_sorted_rows(
        recent_df.select(
            "item_no", "record_id", "provider_name", "exclusion_date", "risk_level"
        )
    ) == [
        (1, 1, "DOE", "20200301", "Critical"),
        (2, 3, "ROE", "20200301", "Critical"),
        (3, 2, "DOE", "20200230", "Critical"),
    ]


def test_exclusion_list_curation(spark, tmp_path):
    assert collect_sorted_rows(
        exclusions.exclusion_list_curation(
            spark, write_data_folder(tmp_path, exclusions=EXCLUSION_ROWS)
        )
    ) == [
        ("all_by_year", "2020", 2, 1),
        ("all_by_year", "2021", 1, 2),
        ("specialty_dist", "AUTISM", 1, 2),
        ("specialty_dist", "NURSING", 1, 3),
        ("specialty_dist", "Speech", 2, 1),
        ("specialty_dist", "Unknown", 1, 4),
        ("therapy_by_state", "TX", 2, 1),
        ("therapy_by_state", "tx", 1, 2),
        ("therapy_by_type", FELONY, 1, 1),
        ("therapy_by_type", LOAN, 1, 2),
        ("therapy_by_type", "Other", 1, 3),
        ("therapy_by_year", "2020", 2, 1),
    ]


def test_excluded_provider_billing(spark, tmp_path):
    claim_rows = records(
        "claim_id received_at provider_id service_date billed_amount payment_amount",
        ("1", EARLY, "N1\t", "2020-02-29", 10, 7),
        ("2", EARLY, "N1\t", "2020-03-01", 20, 15),
        ("3", EARLY, "N1\t", None, None, 99),
        ("4", EARLY, "N2", "2024-01-01", 99, 99),
        ("4", LATE, " ", "2024-01-01", 99, 99),
    )
    billing = exclusions.excluded_provider_billing(
        spark, write_data_folder(tmp_path, claims=claim_rows, exclusions=EXCLUSION_ROWS)
    )
    assert collect_sorted_rows(billing) == [("N1\t", 2, date(2020, 3, 1), 3, 30, 1, 15)]


def test_curation_handles_late_arriving_exclusions(spark, tmp_path):
    raw_lines = [
        utilization_line(code, npi=npi)
        for code, npi in [("97151", "N1"), ("97153", "N9"), ("99213", "N2")]
    ]
    utilization_rows = records(
        "line_id raw_line data_year",
        *((line_id, line, "2023") for line_id, line in enumerate(raw_lines)),
    )
    data_dir = write_data_folder(tmp_path / "data", utilization_csv=utilization_rows)
    totals = collect_by_key(
        utilization.curation_run(spark, data_dir, f"{tmp_path}/early"),
        "dataset",
        "metric",
    )
    assert [
        totals[dataset, "total_records"].amount
        for dataset in ("exclusions", "utilization")
    ] == [0, 2]
    assert len(totals) == 7 and not (tmp_path / "early/exclusions").exists()
    assert {
        entry["dataset"]
        for entry in read_published_records(spark, tmp_path / "early/index", "datasets")
    } == {"utilization"}

    runs = utilization.curation_late_exclusions(
        spark,
        write_data_folder(tmp_path / "data", exclusions=EXCLUSION_ROWS),
        str(tmp_path),
    )
    assert collect_sorted_rows(runs, "total_services") == [
        (1, "N1", False, False, "Low", 0),
        (1, "N9", False, False, "Low", 0),
        (2, "N1", True, True, "Critical", 1),
        (2, "N9", True, False, "Low", 1),
    ]
    expected_versions = {
        "utilization_extract": 1,
        "exclusions": 1,
        "utilization": 2,
        "index": 2,
    }
    assert {
        name: VersionedFolder(spark, f"{tmp_path}/{name}").current().number
        for name in expected_versions
    } == expected_versions


# Community 1 is the path a-b-c with a self-loop on c. Community 2 is d, with edges to c and z (not in providers).
NETWORK = {
    "providers": records(
        "provider_id zip_code is_fraud state provider_name",
        ("a", "1", True, "TX", "Alpha"),
        ("b", "1", False),
        ("c", "1", False),
        ("d", "2", True),
        ("e", None, False),
    ),
    "network_edges": records(
        "edge_id source_id target_id weight relationship",
        (1, "a", "b", 9, "shared_patient"),
        (2, "b", "a", 2.004, "referral"),
        (3, "b", "c", 2.996, "referral"),
        (4, "c", "c", None),
        (5, "d", "c", 1, "referral"),
        (6, "d", "z", 3, "referral"),
    ),
    "claims": records(
        "provider_id patient_id units billed_amount",
        ("b", "P", 21, 301),
        ("b", "Q", 3, 300),
        ("a", "P", 4, 1),
        ("a", "Q", 4, 1),
        ("a", "Q", 2, 1),
        ("y", "Q"),
        ("c", None),
    ),
}


def test_reports_for_predefined_communities(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, **NETWORK)
    assert collect_sorted_rows(communities.rank_communities(spark, data_dir)) == [
        ("1", 1, 3, Decimal("0.333"), 33, "a,b,c")
    ]
    assert collect_sorted_rows(communities.relationship_mix(spark, data_dir)) == [
        ("1", "referral", 2),
        ("1", "unknown", 1),
    ]
    assert collect_sorted_rows(communities.community_edges(spark, data_dir)) == [
        ("1", "a", "b", 2.004, "referral"),
        ("1", "b", "c", 2.996, "referral"),
        ("1", "c", "c", 1, "unknown"),
    ]
    modularity = 6 / 10 - (13 / 20) ** 2 - (4 / 20) ** 2 - (3 / 20) ** 2
    assert collect_sorted_rows(communities.network_summary(spark, data_dir)) == [
        (6, 5, 2, 1, pytest.approx(modularity))
    ]
    assert collect_sorted_rows(communities.community_members(spark, data_dir)) == [
        ("a", "1", 2, "TX", True, 0.083333333, 1),
        ("b", "1", 1, None, False, 0.65, 2),
        ("c", "1", 3, None, False, 0, 4),
    ]
