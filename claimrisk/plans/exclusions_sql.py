"""DuckDB reference queries that compute the expected output of the ``exclusions`` jobs from the input tables."""

from claimrisk import domain
from claimrisk.plans.claims_sql import LATEST_CLAIMS

WHITE_SPACE = "concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))"

_SEARCH_TEXT_EXPR = "upper(concat(specialty, ' ', general))"
_THERAPY_PATTERN = "|".join(domain.THERAPY_KEYWORDS)
_OTHER_HEALTHCARE_PATTERN = "|".join(domain.OTHER_HEALTHCARE_KEYWORDS)

TAG_EXCLUSIONS = f"""
SELECT record_id,
       if(regexp_full_match(excldate, '[0-9]{{8}}') AND excldate >= '0001',
          try_strptime(excldate, '%Y%m%d')::DATE, NULL) AS excl_date,
       year(excl_date)::INT AS excl_year,
       regexp_matches({_SEARCH_TEXT_EXPR}, '{_THERAPY_PATTERN}') AS is_therapy_related,
       is_therapy_related OR regexp_matches({_SEARCH_TEXT_EXPR}, '{_OTHER_HEALTHCARE_PATTERN}') AS is_healthcare_provider
FROM exclusions"""

EXCLUSION_REASONS = f"""
SELECT record_id, excltype, coalesce(meaning, 'Other') AS reason
FROM exclusions
LEFT JOIN (VALUES {", ".join(map(str, domain.EXCLUSION_REASONS.items()))}) known(excltype, meaning) USING (excltype)"""

EXCLUDED_PARTIES = f"""
WITH named AS (
    SELECT *, nullif(trim(busname, {WHITE_SPACE}), '') AS business,
           list_aggregate([nullif(trim(part, {WHITE_SPACE}), '') FOR part IN [firstname, midname, lastname]],
                          'string_agg', ' ') AS person
    FROM exclusions
)
SELECT record_id, trim(npi, {WHITE_SPACE}) AS provider_id,
       left(coalesce(person, business, 'Unknown'), 50) AS provider_name,
       trim(state, {WHITE_SPACE}) AS state, trim(specialty, {WHITE_SPACE}) AS credential,
       trim(city, {WHITE_SPACE}) AS city, if(business IS NULL, 'Individual', 'Organization') AS entity_type,
       reason AS exclusion_type, excldate AS exclusion_date, 'Critical' AS risk_level, 1::DOUBLE AS ensemble_score,
       true AS is_actual_fraud, 0::BIGINT AS total_claims, 0::DECIMAL(28, 2) AS total_billed,
       0::BIGINT AS unique_patients
FROM named JOIN ({EXCLUSION_REASONS}) USING (record_id)"""

RECENT_EXCLUSIONS = f"""
SELECT record_id, row_number() OVER (ORDER BY excl_date DESC NULLS LAST, record_id)::INT AS item_no,
       provider_id, provider_name, state, credential, city, entity_type, exclusion_type, exclusion_date, risk_level
FROM ({EXCLUDED_PARTIES}) JOIN ({TAG_EXCLUSIONS}) USING (record_id)
WHERE is_therapy_related
QUALIFY item_no <= 200"""

EXCLUSION_SUMMARY = f"""
SELECT count(*) AS total_records, count(*) FILTER (is_therapy_related) AS therapy_related,
       count(*) FILTER (is_healthcare_provider) AS healthcare_providers,
       min(excl_year)::VARCHAR || '-' || max(excl_year)::VARCHAR AS date_range,
       count(DISTINCT state) AS states_represented
FROM exclusions JOIN ({TAG_EXCLUSIONS}) USING (record_id)"""

EXCLUSION_LIST_CURATION = f"""
WITH listed AS (
    SELECT * FROM exclusions JOIN ({TAG_EXCLUSIONS}) USING (record_id) JOIN ({EXCLUSION_REASONS}) USING (record_id)
), sections AS (
    SELECT 'all_by_year' AS section, excl_year::VARCHAR AS group_key FROM listed WHERE excl_year >= 2015
    UNION ALL SELECT 'therapy_by_year', excl_year::VARCHAR FROM listed WHERE is_therapy_related AND excl_year >= 2015
    UNION ALL SELECT 'therapy_by_state', state FROM listed WHERE is_therapy_related AND state IS NOT NULL
    UNION ALL SELECT 'therapy_by_type', reason FROM listed WHERE is_therapy_related
    UNION ALL SELECT 'specialty_dist', trim(coalesce(specialty, 'Unknown'), {WHITE_SPACE}) FROM listed
)
SELECT section, group_key, records,
       row_number() OVER (PARTITION BY section ORDER BY if(section LIKE '%year', 0, -records), group_key)::INT item_no
FROM (SELECT section, group_key, count(*) AS records FROM sections GROUP BY ALL)
QUALIFY CASE section WHEN 'therapy_by_state' THEN item_no <= 25 WHEN 'specialty_dist' THEN item_no <= 20 ELSE true END
"""

EXCLUDED_IDS = f"""
SELECT trim(npi, {WHITE_SPACE}) AS excluded_id, count(*) AS exclusion_records, min(excl_date) AS first_excluded
FROM exclusions JOIN ({TAG_EXCLUSIONS}) USING (record_id)
WHERE excluded_id <> ''
GROUP BY excluded_id"""

EXCLUDED_PROVIDER_BILLING = f"""
SELECT provider_id, exclusion_records, first_excluded, count(*) AS claim_count,
       coalesce(sum(billed_amount), 0)::DECIMAL(28, 2) AS total_billed,
       count(*) FILTER (service_date >= first_excluded) AS claims_since,
       coalesce(sum(payment_amount) FILTER (service_date >= first_excluded), 0)::DECIMAL(28, 2) AS paid_since
FROM ({LATEST_CLAIMS}) JOIN ({EXCLUDED_IDS}) ON excluded_id = trim(provider_id, {WHITE_SPACE})
GROUP BY provider_id, exclusion_records, first_excluded"""
