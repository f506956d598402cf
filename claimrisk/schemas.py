"""Declared schemas of the input tables, as ordered mappings from column name to Spark SQL type.

Identifiers and codes are always strings, to preserve leading zeros.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from claimrisk.functions.sql import identifier, named_columns

Schema = Mapping[str, str]

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
TEXT_LIST = "array<string>"

PROVIDERS = {
    "provider_id": "string",
    "provider_name": "string",
    "credential": "string",
    "state": "string",
    "city": "string",
    "zip_code": "string",
    "years_in_practice": "int",
    "is_fraud": "boolean",
    "fraud_ring_id": "bigint",
    "fraud_type": TEXT_LIST,
    "entity_type": "string",
    "num_locations": "int",
}

PATIENTS = {
    "patient_id": "string",
    "age": "int",
    "gender": "string",
    "state": "string",
    "diagnosis_code": "string",
    "severity_level": "int",
    "enrollment_date": "date",
    "is_school_age": "boolean",
}

CLAIMS = {
    "claim_id": "string",
    "provider_id": "string",
    "provider_idx": "bigint",
    "patient_id": "string",
    "service_date": "date",
    "service_hour": "int",
    "day_of_week": "int",
    "is_weekend": "boolean",
    "hcpcs_code": "string",
    "hcpcs_description": "string",
    "code_level": "string",
    "units": "int",
    "billed_amount": MONEY,
    "allowed_amount": MONEY,
    "payment_amount": MONEY,
    "place_of_service": "string",
    "provider_state": "string",
    "patient_state": "string",
    "patient_age": "int",
    "patient_diagnosis": "string",
    "severity_level": "int",
    "is_school_age": "boolean",
    "provider_credential": "string",
    "is_fraud": "boolean",
    "fraud_ring_id": "bigint",
    "fraud_types": "string",
    "received_at": "timestamp_ntz",
}

# Core claim columns: provider, patient, service details and amounts.
REQUIRED_CLAIM_COLUMNS = (
    "provider_id",
    "patient_id",
    "service_date",
    "hcpcs_code",
    "units",
    "billed_amount",
    "allowed_amount",
    "payment_amount",
)

SUBMISSIONS = {
    "claim_id": "string",
    "provider_id": "string",
    "patient_id": "string",
    "service_date": "string",
    "service_hour": "int",
    "hcpcs_code": "string",
    "units": "int",
    "billed_amount": MONEY,
    "place_of_service": "string",
    "received_at": "timestamp_ntz",
}

NETWORK_EDGES = {
    "edge_id": "bigint",
    "source_id": "string",
    "target_id": "string",
    "relationship": "string",
    "weight": "double",
    "is_fraud_edge": "boolean",
}

FEE_SCHEDULE = {
    "hcpcs_code": "string",
    "description": "string",
    "rate": MONEY,
    "unit_minutes": "int",
    "code_level": "string",
}

EXCLUSIONS = {
    "record_id": "bigint",
    "lastname": "string",
    "firstname": "string",
    "midname": "string",
    "busname": "string",
    "general": "string",
    "specialty": "string",
    "npi": "string",
    "dob": "string",
    "address": "string",
    "city": "string",
    "state": "string",
    "zip": "string",
    "excltype": "string",
    "excldate": "string",
    "reindate": "string",
}

# The fields read from a yearly utilization file and their zero-based positions in a record.
UTILIZATION_FIELDS = {
    "rndrng_npi": 0,
    "rndrng_prvdr_last_org_name": 1,
    "rndrng_prvdr_first_name": 2,
    "rndrng_prvdr_crdntls": 4,
    "rndrng_prvdr_ent_cd": 5,
    "rndrng_prvdr_city": 8,
    "rndrng_prvdr_state_abrvtn": 9,
    "rndrng_prvdr_type": 15,
    "hcpcs_cd": 17,
    "tot_benes": 21,
    "tot_srvcs": 22,
    "tot_bene_day_srvcs": 23,
    "avg_sbmtd_chrg": 24,
    "avg_mdcr_alowd_amt": 25,
    "avg_mdcr_pymt_amt": 26,
    "avg_mdcr_stdzd_amt": 27,
}

UTILIZATION = {
    "line_id": "bigint",
    "data_year": "string",
    **dict.fromkeys(UTILIZATION_FIELDS, "string"),
}

_LABEL_COLUMNS = ("is_fraud", "fraud_ring_id", "fraud_type", "fraud_types")

TABLES: dict[str, Schema] = {
    "providers": PROVIDERS,
    "patients": PATIENTS,
    "claims": CLAIMS,
    "submissions": SUBMISSIONS,
    "claims_csv": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "network_edges": NETWORK_EDGES,
    "fee_schedule": FEE_SCHEDULE,
    "exclusions": EXCLUSIONS,
    "utilization": UTILIZATION,
    "utilization_csv": {
        "line_id": "bigint",
        "data_year": "string",
        "raw_line": "string",
    },
    "new_providers": {
        name: dtype for name, dtype in PROVIDERS.items() if name not in _LABEL_COLUMNS
    },
    "new_claims": {
        name: dtype for name, dtype in CLAIMS.items() if name not in _LABEL_COLUMNS
    },
}

# Columns common to all saved provider reports, whether the scores are rule-based or model-based.
RISK_REPORT = {
    "provider_id": "string",
    "provider_name": "string",
    "state": "string",
    "credential": "string",
    "total_billed": MONEY_TOTAL,
    "ensemble_score": "double",
    "risk_level": "string",
}


class SchemaError(ValueError):
    """Raised when an input does not have the columns that a job requires."""


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types; other columns pass through unchanged."""

    def build_cast_sql(name: str, dtype: str) -> str:
        target_type = schema.get(name, dtype)
        if target_type == TEXT_LIST and dtype == "string":
            # The JSON parser also accepts single quotes, as in ['a', 'b'].
            return (
                f"from_json({identifier(name)}, '{TEXT_LIST}', map('mode', 'FAILFAST'))"
            )
        return f"cast({identifier(name)} AS {target_type})"

    if all(schema.get(name, dtype) == dtype for name, dtype in df.dtypes):
        return df
    return df.select(
        *named_columns(
            **{name: build_cast_sql(name, dtype) for name, dtype in df.dtypes}
        )
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise a ``SchemaError`` listing all ``required_columns`` that are missing from ``df``, if any."""
    missing = sorted(set(required_columns) - set(df.columns))
    if missing:
        raise SchemaError(f"{table_name} lacks the column(s) {', '.join(missing)}")
