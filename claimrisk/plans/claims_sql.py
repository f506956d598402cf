"""DuckDB SQL reference queries over the input tables for the jobs in ``claims``."""

from claimrisk.domain import FRAUD_PATTERNS

LATEST_CLAIMS = "SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) = 1"

CLAIM_CALENDAR_FLAGS = """
WITH dated AS (
    SELECT *,
           if(regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND service_date >= '0001',
              try_cast(service_date AS DATE), NULL) AS served
    FROM submissions
)
SELECT claim_id, received_at, served AS service_date, month(served)::INT AS service_month,
       (isodow(served) - 1)::INT AS day_of_week, isodow(served) > 5 AS is_weekend,
       coalesce(age BETWEEN 5 AND 18, false) AS is_school_age,
       coalesce(service_hour BETWEEN 8 AND 14 AND isodow(served) <= 5, false) AS is_school_hours,
       coalesce(hcpcs_code IN ('97151', '97155', '97156'), false) AS is_high_reimb,
       coalesce(providers.state <> patients.state, true) AS is_state_mismatch
FROM dated LEFT JOIN providers USING (provider_id) LEFT JOIN patients USING (patient_id)"""

ENRICH_CLAIMS = """
SELECT claim_id, received_at, s.provider_id, s.patient_id,
       p.state AS provider_state, credential AS provider_credential, is_fraud, fraud_ring_id,
       if(p.provider_id IS NULL, NULL, coalesce(list_aggregate(fraud_type, 'string_agg', ','), '')) AS fraud_types,
       t.state AS patient_state, age AS patient_age, diagnosis_code AS patient_diagnosis, severity_level, is_school_age
FROM submissions s
LEFT JOIN providers p ON p.provider_id = s.provider_id
LEFT JOIN patients t ON t.patient_id = s.patient_id"""

PRICE_CLAIMS = """
SELECT claim_id, received_at, hcpcs_code, units, billed_amount, description AS hcpcs_description, code_level, rate,
       (rate::DECIMAL(28, 2) * units)::DECIMAL(28, 2) AS base_amount
FROM submissions LEFT JOIN fee_schedule USING (hcpcs_code)"""

CLAIMS_VALIDATION = """
WITH counts AS (
    SELECT count(*) AS total_rows,
           count(*) - count(p.provider_id) AS unknown_provider,
           count(*) - count(t.patient_id) AS unknown_patient,
           count(*) - count(f.hcpcs_code) AS unknown_code,
           count(*) - count(service_date) AS missing_date,
           count(*) FILTER (billed_amount IS NULL OR allowed_amount IS NULL OR payment_amount IS NULL)
               AS missing_amount,
           count(*) FILTER (day_of_week <> isodow(service_date) - 1) AS stale_weekday,
           count(*) FILTER (is_weekend <> (isodow(service_date) > 5)) AS wrong_weekend,
           count(*) - count(DISTINCT (claim_id, received_at)) AS repeated_row,
           count(DISTINCT (claim_id, received_at)) - count(DISTINCT claim_id) AS superseded_version
    FROM claims c
    LEFT JOIN providers p ON p.provider_id = c.provider_id
    LEFT JOIN patients t ON t.patient_id = c.patient_id
    LEFT JOIN fee_schedule f ON f.hcpcs_code = c.hcpcs_code
)
SELECT check_name, failed_rows, total_rows, failed_rows / greatest(total_rows, 1) AS failed_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows)"""

EXCESSIVE_WEEKLY_HOURS = f"""
SELECT patient_id, date_trunc('week', service_date)::DATE AS week_start,
       sum(units::BIGINT * unit_minutes) / 60 AS total_hours, count(*) AS claim_count,
       count(DISTINCT provider_id) AS provider_count, coalesce(sum(billed_amount), 0)::DECIMAL(28, 2) AS total_billed
FROM ({LATEST_CLAIMS}) JOIN fee_schedule USING (hcpcs_code)
WHERE patient_id IS NOT NULL AND service_date IS NOT NULL AND units IS NOT NULL
GROUP BY ALL
HAVING sum(units::BIGINT * unit_minutes) > 2400"""

CLAIMS_DISTRIBUTION_REPORT = """
WITH sections AS (
    SELECT 'by_code' AS section, hcpcs_code AS group_key, * FROM claims
    UNION ALL SELECT 'fraud_vs_legit', ['legit', 'fraud'][is_fraud::INT + 1], * FROM claims
    UNION ALL SELECT 'by_month', month(service_date)::VARCHAR, * FROM claims
)
SELECT section, group_key, count(*) AS claim_count, count(*) FILTER (is_fraud) AS fraud_claims,
       coalesce(sum(billed_amount), 0)::DECIMAL(28, 2) AS total_billed,
       avg(billed_amount)::DOUBLE AS avg_billed, avg(units) AS avg_units
FROM sections WHERE group_key IS NOT NULL GROUP BY ALL"""

CODE_SHARES = """
SELECT hcpcs_code, n AS claim_count, 100 * n / sum(n) OVER () AS pct_of_total,
       100 * (sum(n) OVER (ORDER BY hcpcs_code) - n) / sum(n) OVER () AS start_pct,
       100 * n / max(n) OVER () AS pct_of_max
FROM (SELECT hcpcs_code, count(*) AS n FROM claims WHERE hcpcs_code IS NOT NULL GROUP BY ALL)"""

DATASET_PROFILE = """
SELECT table_name, metric, coalesce(amount, 0)::DOUBLE AS amount FROM (
    SELECT 'providers' AS table_name, 'row_count' AS metric, count(*) AS amount FROM providers
    UNION ALL SELECT 'providers', 'fraud_count', count(*) FROM providers WHERE is_fraud
    UNION ALL SELECT 'providers', 'fraud_rate', avg(if(is_fraud, 1, 0)) FROM providers
    UNION ALL SELECT 'providers', 'rings', count(DISTINCT fraud_ring_id) FROM providers WHERE fraud_ring_id >= 0
    UNION ALL SELECT 'patients', 'row_count', count(*) FROM patients
    UNION ALL SELECT 'patients', 'school_age_count', count(*) FROM patients WHERE is_school_age
    UNION ALL SELECT 'patients', 'male_share', avg(if(gender = 'M', 1, 0)) FROM patients
    UNION ALL SELECT 'patients', 'female_share', avg(if(gender = 'F', 1, 0)) FROM patients
    UNION ALL SELECT 'claims', 'row_count', count(*) FROM claims
    UNION ALL SELECT 'claims', 'fraud_count', count(*) FROM claims WHERE is_fraud
    UNION ALL SELECT 'claims', 'fraud_rate', avg(if(is_fraud, 1, 0)) FROM claims
    UNION ALL SELECT 'network_edges', 'row_count', count(*) FROM network_edges
    UNION ALL SELECT 'network_edges', 'fraud_count', count(*) FROM network_edges WHERE is_fraud_edge
)"""

FRAUD_PATTERN_COUNTS = f"""
SELECT fraud_pattern,
       (SELECT count(*) FROM providers WHERE is_fraud AND list_contains(fraud_type, fraud_pattern)) AS provider_count
FROM (SELECT unnest({list(FRAUD_PATTERNS)}) AS fraud_pattern)"""

UNSUPERVISED_CREDENTIAL_BILLING = f"""
WITH known AS (
    SELECT c.*, credential FROM ({LATEST_CLAIMS}) c JOIN providers USING (provider_id)
), judged AS (
    SELECT *, hcpcs_code IN ('97151', '97155', '97156') AS is_analyst_level,
           is_analyst_level AND NOT EXISTS (
               FROM known a
               WHERE a.credential IN ('BCBA', 'BCBA-D') AND a.patient_id = t.patient_id
                 AND a.service_date = t.service_date
           ) AS is_unsupervised
    FROM known t WHERE credential = 'RBT'
)
SELECT provider_id, count(*) AS claim_count, count(*) FILTER (is_analyst_level) AS analyst_claims,
       count(*) FILTER (is_unsupervised) AS unsupervised_claims,
       coalesce(sum(billed_amount) FILTER (is_unsupervised), 0)::DECIMAL(28, 2) AS unsupervised_billed,
       coalesce(sum(payment_amount) FILTER (is_unsupervised), 0)::DECIMAL(28, 2) AS unsupervised_paid
FROM judged GROUP BY provider_id HAVING unsupervised_claims > 0"""

HOLIDAY_BILLING = f"""
WITH dated AS (
    SELECT *, strftime(service_date, '%m-%d') AS on_day,
           on_day IN ('01-01', '06-19', '07-04', '11-11', '12-25')
           OR isodow(service_date) = 4 AND on_day BETWEEN '11-22' AND '11-28'
           OR isodow(service_date) = 1 AND (
               on_day BETWEEN '01-15' AND '01-21' OR on_day BETWEEN '02-15' AND '02-21'
               OR on_day BETWEEN '05-25' AND '05-31' OR on_day BETWEEN '09-01' AND '09-07'
               OR on_day BETWEEN '10-08' AND '10-14') AS is_holiday
    FROM ({LATEST_CLAIMS}) WHERE provider_id IS NOT NULL AND service_date IS NOT NULL
), totals AS (
    SELECT provider_id, count(*) AS claim_count, count(*) FILTER (is_holiday) AS holiday_claims,
           count(DISTINCT service_date) FILTER (is_holiday) AS holiday_days,
           coalesce(sum(billed_amount) FILTER (is_holiday), 0)::DECIMAL(28, 2) AS holiday_billed
    FROM dated GROUP BY provider_id
)
SELECT *, holiday_claims / claim_count AS holiday_ratio,
       sum(holiday_claims) OVER () / sum(claim_count) OVER () AS overall_ratio,
       if(overall_ratio IN (0, 1), 0, (holiday_claims - claim_count * overall_ratio)
           / sqrt(claim_count * overall_ratio * (1 - overall_ratio))) AS excess_score
FROM totals"""

GEOGRAPHIC_IMPOSSIBILITY = f"""
WITH sessions AS (
    SELECT claim_id, provider_id, service_date, service_hour, billed_amount,
           translate(trim(if(place_of_service = '11', provider_state, patient_state), ' \t\n\v\f\r'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS service_state,
           (service_date - DATE '1970-01-01') * 1440 + service_hour * 60 AS starts,
           starts + units::BIGINT * unit_minutes AS ends
    FROM ({LATEST_CLAIMS}) JOIN fee_schedule USING (hcpcs_code)
    WHERE place_of_service IN ('11', '12', '03') AND service_state <> '' AND service_hour BETWEEN 0 AND 23 AND units > 0
)
SELECT a.claim_id, provider_id, entity_type, a.service_date, a.service_hour, a.service_state, a.billed_amount,
       count(*) AS conflicting_claims, count(DISTINCT b.service_state) AS conflicting_states
FROM sessions a JOIN sessions b USING (provider_id) LEFT JOIN providers USING (provider_id)
WHERE a.service_state <> b.service_state AND a.starts < b.ends AND b.starts < a.ends
GROUP BY ALL"""
