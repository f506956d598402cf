"""Tests for the holiday billing and geographic impossibility screens, using small synthetic datasets."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from claimrisk.functions.claim_flags import is_holiday
from claimrisk.operators.intervals import find_cross_label_overlaps
from claimrisk.plans import claims
from tests.support import write_data_folder, make_dataframe, collect_by_key

pytestmark = pytest.mark.overlapped

FEES = [{"hcpcs_code": "97153", "unit_minutes": 15}]


def claim(claim_id, received_at="2025-01-01", **overrides):
    return {
        "claim_id": claim_id,
        "received_at": received_at,
        "provider_id": "p",
        **overrides,
    }


def session(claim_id, day, hour, units, state, place="12", **overrides):
    service_fields = {
        "service_date": f"2024-03-{day:02d}",
        "service_hour": hour,
        "units": units,
        "hcpcs_code": "97153",
    }
    return claim(
        claim_id,
        **service_fields
        | {"place_of_service": place, "patient_state": state}
        | overrides,
    )


def test_is_holiday_matches_calendar_for_two_years(spark):
    dates_df = make_dataframe(
        spark, service_date=[date(2021, 1, 1) + timedelta(n) for n in range(730)]
    )
    assert [
        f"{row[0]:%m-%d}" for row in sorted(dates_df.where(is_holiday()).collect())
    ] == [
        *(
            "01-01",
            "01-18",
            "02-15",
            "05-31",
            "06-19",
            "07-04",
            "09-06",
            "10-11",
            "11-11",
            "11-25",
            "12-25",
        ),
        *(
            "01-01",
            "01-17",
            "02-21",
            "05-30",
            "06-19",
            "07-04",
            "09-05",
            "10-10",
            "11-11",
            "11-24",
            "12-25",
        ),
    ]


def test_holiday_billing_counts_only_the_latest_version(spark, tmp_path):
    rows = [
        claim("1", service_date="2024-07-04", billed_amount="10.50"),
        claim("2", service_date="2024-07-04", billed_amount="-0.50"),
        claim("3", service_date="2024-12-25", billed_amount="99"),
        claim("3", "2025-02-01", service_date="2024-12-26", provider_id="q"),
        claim("4", service_date="2024-12-27", provider_id="q"),
        claim("5", service_date="2024-12-25"),
        claim("5", "2025-02-01"),
    ]
    stats_by_provider = collect_by_key(
        claims.holiday_billing(spark, write_data_folder(tmp_path, claims=rows)),
        "provider_id",
    )
    assert stats_by_provider["p"][1:] == (2, 2, 1, 10, 1, 0.5, pytest.approx(2**0.5))
    assert stats_by_provider["q"][1:] == (2, 0, 0, 0, 0, 0.5, pytest.approx(-(2**0.5)))


def test_overlap_counts_match_brute_force(crowded):
    rng = random.Random(1)
    starts = [
        (rng.choice("kkkab"), rng.choice("xxyz"), rng.randint(-40, 40))
        for _ in range(300)
    ]
    rows = [
        (*row, row[2] + rng.choice([1, 1, 2, 3, 7, 8, 9, 2**40])) for row in starts
    ] + [("alone", "x", 0, 5)] * 2
    expected = {}
    for key, label, start, stop in rows:
        overlaps = Counter(
            row[1]
            for row in rows
            if row[0] == key and row[1] != label and row[2] < stop and start < row[3]
        )
        expected |= (
            {(key, label, start, stop): (overlaps.total(), len(overlaps))}
            if overlaps
            else {}
        )
    intervals_df = make_dataframe(
        crowded, **dict(zip(["key", "label", "start", "stop"], zip(*rows)))
    )
    assert {
        row[:4]: row[4:]
        for row in find_cross_label_overlaps(intervals_df, "key", "label").collect()
    } == expected


def test_sparse_overlaps_are_found_across_cell_boundaries(crowded):
    rng = random.Random(2)
    starts = [
        (rng.randint(1, 17), rng.choice("wxyz"), rng.randint(-150, 150))
        for _ in range(600)
    ]
    rows = [
        (max_length, label, start, start + rng.randint(1, max_length))
        for max_length, label, start in starts
    ]
    expected = set()
    for key, label, start, stop in rows:
        overlaps = Counter(
            row[1]
            for row in rows
            if row[0] == key and row[1] != label and row[2] < stop and start < row[3]
        )
        expected |= (
            {(key, label, start, stop, overlaps.total(), len(overlaps))}
            if overlaps
            else set()
        )
    intervals_df = make_dataframe(
        crowded, **dict(zip(["key", "label", "start", "stop"], zip(*rows)))
    )
    assert sorted(
        find_cross_label_overlaps(intervals_df, "key", "label").collect()
    ) == sorted(expected)


def test_conflicts_count_duplicates_once_and_skip_null_provider_or_state(
    crowded, tmp_path
):
    rows = [
        *[session("sent twice", 1, 9, 4, "TX")] * 2,
        session(None, 1, 9, 4, "CA"),
        session("no state", 1, 9, 4, None),
        session("no units", 1, 9, None, "FL"),
        *(
            session(f"nobody in {state}", 1, 9, 4, state, provider_id=None)
            for state in ("NY", "FL")
        ),
    ]
    data_dir = write_data_folder(tmp_path, claims=rows, providers=[], fee_schedule=FEES)
    conflicts_by_claim = collect_by_key(
        claims.geographic_impossibility(crowded, data_dir), "claim_id"
    )
    assert {claim_id: row[-2:] for claim_id, row in conflicts_by_claim.items()} == {
        "sent twice": (1, 1),
        None: (1, 1),
    }


def test_sessions_conflict_across_midnight_but_not_when_adjacent(spark, tmp_path):
    rows = [
        session("late", 1, 23, 5, "TX"),
        session("next day", 2, 0, 4, " ca\t"),
        session("office", 2, 0, 1, "TX", place="11", provider_state="NY"),
        session("touching", 2, 1, 4, "NY"),
        session("telehealth", 2, 0, 4, "FL", place="02"),
        session("blank", 2, 0, 4, " "),
        session("unpriced", 2, 0, 4, "FL", hcpcs_code="97153 "),
        session("colleague", 2, 0, 4, "FL", provider_id="q"),
        session("corrected", 2, 0, 4, "FL"),
        session("corrected", 9, 0, 4, "FL", received_at="2025-02-01"),
    ]
    data_dir = write_data_folder(tmp_path, claims=rows, providers=[], fee_schedule=FEES)
    conflicts = claims.geographic_impossibility(spark, data_dir).collect()
    actual = {row.claim_id: (row.service_state, *row[-2:]) for row in conflicts}
    assert actual == {
        "late": ("TX", 2, 2),
        "next day": ("CA", 2, 2),
        "office": ("NY", 2, 2),
    }
