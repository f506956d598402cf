"""DuckDB reference queries for the expected output of the ``streams`` jobs once all input has been processed."""

from claimrisk.plans.claims_sql import LATEST_CLAIMS
from claimrisk.plans.exclusions_sql import EXCLUDED_IDS, WHITE_SPACE
from claimrisk.plans.features_sql import (
    BENFORDS_DEVIATION,
    BILLING_FEATURES,
    TEMPORAL_FEATURES,
    VOLUME_FEATURES,
)
from claimrisk.schemas import REQUIRED_CLAIM_COLUMNS

STREAM_CLAIMS_INTAKE = f"""
SELECT claim_id, received_at, first_received_at, version_count, {", ".join(REQUIRED_CLAIM_COLUMNS)}
FROM ({LATEST_CLAIMS})
JOIN (SELECT claim_id, min(received_at) AS first_received_at, count(DISTINCT received_at) AS version_count
      FROM claims GROUP BY claim_id) USING (claim_id)"""

STREAM_PROVIDER_FEATURES = f"""
SELECT provider_id, total_claims, unique_patients, total_billed, std_billed, high_reimb_code_ratio,
       billed_to_allowed_ratio, claims_per_patient, weekend_billing_ratio, school_hours_ratio, benfords_deviation
FROM ({VOLUME_FEATURES})
JOIN ({BILLING_FEATURES}) USING (provider_id)
JOIN ({TEMPORAL_FEATURES}) USING (provider_id)
JOIN ({BENFORDS_DEVIATION}) USING (provider_id)"""

STREAM_MONTHLY_CLAIMS = """
SELECT date_trunc('month', service_date)::DATE AS month_start, count(*) AS claim_count,
       count(*) FILTER (is_fraud) AS fraud_claims,
       count(*) FILTER (received_at::DATE - service_date > 30) AS late_claims,
       coalesce(sum(billed_amount), 0)::DECIMAL(28, 2) AS total_billed
FROM claims WHERE service_date IS NOT NULL GROUP BY ALL"""

STREAM_EXCLUSION_SCREEN = f"""
SELECT DISTINCT claim_id, received_at, provider_id, service_date, billed_amount, first_excluded,
       coalesce(service_date >= first_excluded, false) AS is_after_exclusion
FROM claims JOIN ({EXCLUDED_IDS}) ON excluded_id = trim(provider_id, {WHITE_SPACE})"""

INCREMENTAL_FEATURE_REFRESH = f"""
SELECT provider_id, count(*) AS total_claims, count(DISTINCT patient_id) AS unique_patients,
       coalesce(sum(billed_amount), 0)::DECIMAL(28, 2) AS total_billed,
       coalesce(sum(allowed_amount), 0)::DECIMAL(28, 2) AS total_allowed,
       coalesce(sum(payment_amount), 0)::DECIMAL(28, 2) AS total_payment,
       coalesce(max(billed_amount), 0)::DECIMAL(18, 2) AS max_billed, coalesce(avg(units), 0) AS avg_units
FROM ({LATEST_CLAIMS}) WHERE provider_id IS NOT NULL GROUP BY provider_id"""
