"""Tests for provider features, using cases small enough to verify by hand."""

from decimal import Decimal

import pytest

from claimrisk.operators import categories, features
from claimrisk.operators.learning.inputs import standardize
from claimrisk.plans.features import provider_features
from claimrisk.schemas import SchemaError
from claimrisk.sources.reports import read_report
from tests.support import (
    write_data_folder,
    make_dataframe,
    collect_by_key,
    table,
    values,
)

CLAIMS = {
    "spread": [
        {"billed_amount": amount, "allowed_amount": 100, "patient_id": "P"}
        for amount in (100, 200, 300)
    ],
    "single": [
        {
            "billed_amount": 5,
            "allowed_amount": 0,
            "units": 3,
            "service_date": "2024-05-01",
        }
    ],
    "codes": [
        {"hcpcs_code": code} for code in ("97151", "97153", "97153 ", "97155", None)
    ],
    "school": [
        {
            "is_school_age": is_school_age,
            "day_of_week": day,
            "service_hour": hour,
            "is_weekend": is_weekend,
        }
        for is_school_age, day, hour, is_weekend in [
            (True, 0, 8, False),
            (True, 0, 14, False),
            (True, 0, 15, False),
            (True, 5, 10, True),
            (False, 0, 10, None),
        ]
    ],
    "months": [
        {"service_date": day}
        for day in ("2024-01-05", "2025-01-06", "2024-02-01", "2024-03-01", None)
    ],
    "states": [
        {"provider_state": "CA", "patient_state": state}
        for state in ("CA", "ca", "NV", None)
    ],
    "ones": [{"billed_amount": "99.50"}] * 10,
    "zeros": [{"billed_amount": "0.50"}] * 10,
    "nine": [{"billed_amount": "99.50"}] * 9 + [{}],
    "idle": [],
}


@pytest.fixture(scope="module")
def measured(spark):
    claims = [
        {"provider_id": provider_id, **claim}
        for provider_id, rows in CLAIMS.items()
        for claim in rows
    ]
    providers_df = table(
        spark, "providers", ({"provider_id": provider_id} for provider_id in CLAIMS)
    )
    unmatched_claims = [{"provider_id": "unlisted"}, {}]
    return collect_by_key(
        features.build_provider_features(
            providers_df, table(spark, "claims", claims + unmatched_claims)
        ),
        "provider_id",
    )


@pytest.mark.parametrize(
    ("provider", "expected"),
    [
        (
            "spread",
            {
                "avg_billed": 200,
                "std_billed": 100,
                "billed_to_allowed_ratio": 2,
                "claims_per_patient": 3,
            },
        ),
        (
            "single",
            {
                "std_billed": 0,
                "std_units": 0,
                "billed_to_allowed_ratio": 0,
                "billing_entropy": 0,
            },
        ),
        (
            "codes",
            {
                "high_reimb_code_ratio": 0.4,
                "code_ratio_97153": 0.25,
                "code_ratio_97152": 0,
            },
        ),
        (
            "school",
            {
                "school_hours_ratio": 0.5,
                "weekend_billing_ratio": 0.25,
                "claims_per_patient": 5,
            },
        ),
        ("months", {"billing_entropy": 1.5}),
        ("states", {"state_mismatch_ratio": 0.75, "unique_patient_states": 3}),
        ("ones", {"benfords_deviation": 0.750595}),
        ("zeros", {"benfords_deviation": 0}),
        ("nine", {"benfords_deviation": 0}),
    ],
)
def test_feature_values(measured, provider, expected):
    assert {name: measured[provider][name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_known_providers_get_a_row_with_or_without_claims(measured):
    assert measured.keys() == CLAIMS.keys()
    assert [measured["idle"][name] for name in features.MODEL_INPUTS] == [0] * 32


def test_schema_error_lists_missing_columns(spark):
    claims_df = table(spark, "claims", []).drop("units", "is_weekend")
    with pytest.raises(SchemaError, match="is_weekend, units"):
        features.compute_claim_features(claims_df)
    assert features.compute_claim_features(
        claims_df, features.code_mix_feature_group(["0362T"])
    ).columns == ["provider_id", "code_ratio_0362T"]


def test_categories_are_encoded_in_sorted_order_and_unseen_values_as_null(spark):
    def make_providers(*credentials):
        return table(
            spark,
            "providers",
            ({"credential": credential} for credential in credentials),
        )

    codes = categories.category_codes(
        make_providers("BCaBA", "BCBA-D", None, "BCBA", "BCaBA")
    )
    encoded_df = categories.encode(
        make_providers("BCBA", "BCBA-D", "BCaBA", None, "new"), codes
    )
    expected = {"BCBA": 0, "BCBA-D": 1, "BCaBA": 2, None: 3, "new": 3}
    assert values(encoded_df, "credential_encoded", "credential") == expected


def test_standardize_uses_population_stddev(spark):
    df = make_dataframe(
        spark, money=[Decimal("1.00"), Decimal("3.00")], constant=[0.1, 0.1]
    )
    assert sorted(standardize(df, df.columns).collect()) == [(-1, 0), (1, 0)]


def test_rerun_replaces_the_feature_table(spark, tmp_path):
    for name in ("first", "second"):
        data_dir = write_data_folder(
            tmp_path / name, providers=[{"provider_id": name}], claims=[]
        )
        provider_features(spark, data_dir, str(tmp_path))
    assert collect_by_key(
        read_report(spark, f"{tmp_path}/features", "providers"), "provider_id"
    ).keys() == {"second"}


@pytest.mark.overlapped
def test_with_network_appends_graph_features(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, providers=[{"provider_id": "a"}], claims=[], network_edges=[]
    )
    assert provider_features(spark, data_dir, with_network=True).first()[-6:] == (
        0,
        1,
        0,
        "a",
        1,
        0,
    )
