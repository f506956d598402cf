"""DuckDB reference queries that compute the expected output of the ``features`` jobs from the input tables."""

from claimrisk.domain import THERAPY_CODES
from claimrisk.operators.features import ALL_FEATURES, MODEL_INPUTS

_PER_PROVIDER_CLAUSE = "FROM claims WHERE provider_id IS NOT NULL GROUP BY provider_id"

VOLUME_FEATURES = f"""
SELECT provider_id,
       count(*) AS total_claims,
       coalesce(sum(billed_amount), 0)::DECIMAL(28, 2) AS total_billed,
       coalesce(sum(allowed_amount), 0)::DECIMAL(28, 2) AS total_allowed,
       coalesce(sum(payment_amount), 0)::DECIMAL(28, 2) AS total_payment,
       coalesce(avg(billed_amount), 0)::DOUBLE AS avg_billed,
       coalesce(stddev_samp(billed_amount), 0) AS std_billed,
       coalesce(max(billed_amount), 0)::DECIMAL(18, 2) AS max_billed,
       count(DISTINCT patient_id) AS unique_patients,
       coalesce(avg(units), 0) AS avg_units,
       coalesce(max(units), 0) AS max_units,
       coalesce(stddev_samp(units), 0) AS std_units
{_PER_PROVIDER_CLAUSE}"""

_CODE_RATIO_EXPRS = ",\n".join(
    f"count(*) FILTER (hcpcs_code = '{code}') / greatest(count(hcpcs_code), 1) AS code_ratio_{code}"
    for code in THERAPY_CODES
)
CODE_MIX = f"SELECT provider_id, {_CODE_RATIO_EXPRS} {_PER_PROVIDER_CLAUSE}"

BILLING_FEATURES = f"""
SELECT provider_id,
       count(*) FILTER (hcpcs_code IN ('97151', '97155', '97156')) / count(*) AS high_reimb_code_ratio,
       if(sum(allowed_amount) > 0, coalesce(sum(billed_amount), 0)::DOUBLE / sum(allowed_amount)::DOUBLE, 0)
           AS billed_to_allowed_ratio,
       count(*) / greatest(count(DISTINCT patient_id), 1) AS claims_per_patient
{_PER_PROVIDER_CLAUSE}"""

TEMPORAL_FEATURES = f"""
WITH months AS (
    SELECT provider_id, count(*) / sum(count(*)) OVER (PARTITION BY provider_id) AS p
    FROM claims WHERE service_date IS NOT NULL GROUP BY provider_id, month(service_date)
), spread AS (
    SELECT provider_id, -sum(p * log2(p + 1e-10)) AS bits FROM months GROUP BY provider_id
), shares AS (
    SELECT provider_id,
           coalesce(avg(is_weekend::INT), 0) AS weekend_billing_ratio,
           count(*) FILTER (is_school_age AND service_hour BETWEEN 8 AND 14 AND day_of_week < 5)
               / greatest(count(*) FILTER (is_school_age), 1) AS school_hours_ratio
    {_PER_PROVIDER_CLAUSE}
)
SELECT shares.*, coalesce(bits, 0) AS billing_entropy FROM shares LEFT JOIN spread USING (provider_id)"""

GEOGRAPHIC_FEATURES = f"""
SELECT provider_id,
       avg(coalesce(provider_state <> patient_state, true)::INT) AS state_mismatch_ratio,
       count(DISTINCT patient_state) AS unique_patient_states
{_PER_PROVIDER_CLAUSE}"""

BENFORDS_DEVIATION = """
WITH amounts AS (
    SELECT provider_id, abs(billed_amount::DECIMAL(38, 2) * 100)::HUGEINT AS cents
    FROM claims WHERE provider_id IS NOT NULL
), wholes AS (
    SELECT provider_id, (cents + 49 + cents // 100 % 2) // 100 AS whole FROM amounts
), digits AS (
    SELECT provider_id, count(whole) AS n, list(left(whole::VARCHAR, 1)::INT) FILTER (whole > 0) AS firsts
    FROM wholes GROUP BY provider_id
)
SELECT provider_id,
       if(n >= 10 AND len(firsts) > 0,
          sqrt(list_sum([pow(len([f FOR f IN firsts IF f = d]) / len(firsts) - log10(1 + 1 / d), 2)
                         FOR d IN range(1, 10)])),
          0) AS benfords_deviation
FROM digits"""

ENCODE_CATEGORIES = """
SELECT provider_id,
       credential, (dense_rank() OVER (ORDER BY credential NULLS LAST) - 1)::INT AS credential_encoded,
       entity_type, (dense_rank() OVER (ORDER BY entity_type NULLS LAST) - 1)::INT AS entity_type_encoded
FROM providers"""

_ZERO_FILLED_FEATURES = ", ".join(
    f"coalesce({name}, 0) AS {name}" for name in ALL_FEATURES.figures
)
PROVIDER_FEATURES = f"""
SELECT provider_id, is_fraud, fraud_ring_id, p.credential, p.entity_type,
       coalesce(years_in_practice, 0) AS years_in_practice, coalesce(num_locations, 0) AS num_locations,
       credential_encoded, entity_type_encoded, {_ZERO_FILLED_FEATURES}
FROM providers p
JOIN ({ENCODE_CATEGORIES}) USING (provider_id)
LEFT JOIN ({VOLUME_FEATURES}) USING (provider_id)
LEFT JOIN ({CODE_MIX}) USING (provider_id)
LEFT JOIN ({BILLING_FEATURES}) USING (provider_id)
LEFT JOIN ({TEMPORAL_FEATURES}) USING (provider_id)
LEFT JOIN ({GEOGRAPHIC_FEATURES}) USING (provider_id)
LEFT JOIN ({BENFORDS_DEVIATION}) USING (provider_id)"""

_Z_SCORE_EXPRS = ",\n".join(
    f"if(min({x}) OVER () = max({x}) OVER (), 0, ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER ())::DOUBLE AS {x}"
    for x in MODEL_INPUTS
)
STANDARDIZED_INPUTS = f"SELECT provider_id, is_fraud::INT AS fraud_label, {_Z_SCORE_EXPRS} FROM ({PROVIDER_FEATURES})"

TOP_MARKUP_PROVIDERS = f"""
SELECT provider_id,
       row_number() OVER (ORDER BY round(f.billed_to_allowed_ratio, 9) DESC, provider_id)::INT AS item_no,
       provider_name, total_claims, total_billed, total_allowed,
       round(f.billed_to_allowed_ratio, 9) AS billed_to_allowed_ratio, weekend_billing_ratio, benfords_deviation
FROM ({PROVIDER_FEATURES}) f JOIN providers USING (provider_id)
QUALIFY item_no <= 10"""

CLASS_WEIGHTS = """
SELECT provider_id, is_fraud,
       if(is_fraud, count(*) FILTER (NOT is_fraud) OVER () / count(*) OVER own_class, 1) AS boosted_weight,
       count(*) OVER () / (2 * count(*) OVER own_class) AS forest_weight
FROM providers
WINDOW own_class AS (PARTITION BY is_fraud)"""
