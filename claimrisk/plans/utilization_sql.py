"""DuckDB reference queries over the input tables that define the expected output of the ``utilization`` jobs."""

from claimrisk.domain import THERAPY_CODES
from claimrisk.plans.exclusions_sql import EXCLUDED_IDS, EXCLUSION_SUMMARY, WHITE_SPACE
from claimrisk.plans.loading_sql import CSV_FIELDS
from claimrisk.schemas import UTILIZATION_FIELDS


def _parse_number_sql(column: str) -> str:
    value = f"try_cast(trim({column}) AS DOUBLE)"
    is_numeric = rf"regexp_full_match({column}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"if({is_numeric} AND abs({value}) < 1e15, {value}, 0)"


def _first(attribute: str) -> str:
    return f"first(rndrng_prvdr_{attribute} ORDER BY line_id) FILTER (rndrng_prvdr_{attribute} IS NOT NULL)"


_IS_EXCLUDED = f"coalesce(trim(rndrng_npi, {WHITE_SPACE}) IN (SELECT excluded_id FROM ({EXCLUDED_IDS})), false)"

UTILIZATION_TYPED = f"""
SELECT line_id, data_year, rndrng_npi, hcpcs_cd,
       trunc({_parse_number_sql("tot_benes")})::BIGINT AS tot_benes,
       trunc({_parse_number_sql("tot_srvcs")})::BIGINT AS tot_srvcs,
       trunc({_parse_number_sql("tot_bene_day_srvcs")})::BIGINT AS tot_bene_day_srvcs,
       {_parse_number_sql("avg_sbmtd_chrg")} AS avg_sbmtd_chrg,
       {_parse_number_sql("avg_mdcr_alowd_amt")} AS avg_mdcr_alowd_amt,
       {_parse_number_sql("avg_mdcr_pymt_amt")} AS avg_mdcr_pymt_amt,
       {_parse_number_sql("avg_mdcr_stdzd_amt")} AS avg_mdcr_stdzd_amt
FROM utilization"""

FLAG_EXCLUDED = f"SELECT line_id, data_year, rndrng_npi, hcpcs_cd, {_IS_EXCLUDED} AS is_excluded FROM utilization"

_THERAPY_LINES = f"""
SELECT * FROM ({UTILIZATION_TYPED}) JOIN (SELECT line_id, COLUMNS('rndrng_prvdr_.*') FROM utilization) USING (line_id)
WHERE hcpcs_cd IN {THERAPY_CODES}"""

_VOLUME_AGGREGATES = """sum(tot_srvcs)::BIGINT AS total_services, sum(tot_benes)::BIGINT AS total_beneficiaries,
       avg(avg_sbmtd_chrg) AS avg_submitted_charge, avg(avg_mdcr_pymt_amt) AS avg_payment"""

UTILIZATION_ROLLUP = f"""
SELECT rndrng_npi AS provider_id, {_first("last_org_name")} AS last_org_name, {_first("first_name")} AS first_name,
       {_first("crdntls")} AS credential, {_first("state_abrvtn")} AS state, {_first("city")} AS city,
       {_first("type")} AS provider_type, {_first("ent_cd")} AS entity_code, {_VOLUME_AGGREGATES},
       count(DISTINCT hcpcs_cd)::INT AS num_codes, string_agg(DISTINCT hcpcs_cd, ',' ORDER BY hcpcs_cd) AS codes_used,
       {_IS_EXCLUDED} AS is_excluded
FROM ({_THERAPY_LINES}) WHERE rndrng_npi IS NOT NULL GROUP BY rndrng_npi"""

UTILIZATION_BY_CODE = f"""
SELECT hcpcs_cd AS hcpcs_code, count(DISTINCT rndrng_npi) AS provider_count, {_VOLUME_AGGREGATES}
FROM ({_THERAPY_LINES}) GROUP BY hcpcs_cd"""

UTILIZATION_BREAKDOWNS = f"""
WITH lines AS ({_THERAPY_LINES}), sections AS (
    SELECT 'by_year' AS section, data_year AS group_key, * FROM lines
    UNION ALL SELECT 'by_state', rndrng_prvdr_state_abrvtn, * FROM lines
    UNION ALL SELECT 'by_provider_type', rndrng_prvdr_type, * FROM lines
), counts AS (
    SELECT section, group_key, count(DISTINCT rndrng_npi) AS provider_count, sum(tot_srvcs)::BIGINT AS total_services
    FROM sections WHERE group_key IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY section ORDER BY if(section = 'by_year', 0, -provider_count), group_key)::INT
              AS item_no
FROM counts
QUALIFY CASE section WHEN 'by_state' THEN item_no <= 25 WHEN 'by_provider_type' THEN item_no <= 15 ELSE true END"""

UTILIZATION_SUMMARY = f"""
SELECT count(*) AS total_records, count(DISTINCT rndrng_npi) AS unique_providers,
       count(DISTINCT rndrng_npi) FILTER (is_excluded) AS excluded_providers,
       coalesce(string_agg(DISTINCT data_year, ',' ORDER BY data_year), '') AS years_covered
FROM ({FLAG_EXCLUDED}) WHERE hcpcs_cd IN {THERAPY_CODES}"""

UTILIZATION_CURATION = f"""
SELECT provider_id, row_number() OVER (ORDER BY total_services DESC, provider_id)::INT AS item_no,
       if(entity_code = 'I', trim(concat_ws(' ', first_name, last_org_name), {WHITE_SPACE}), last_org_name)
           AS provider_name,
       state, credential, if(entity_code = 'I', 'Individual', 'Organization') AS entity_type, provider_type,
       total_services, total_beneficiaries, avg_submitted_charge, avg_payment, codes_used, num_codes, is_excluded,
       if(is_excluded, 'Critical', 'Low') AS risk_level
FROM ({UTILIZATION_ROLLUP})
QUALIFY item_no <= 100"""

_FIELD_PROJECTIONS = ", ".join(
    f"f[{position + 1}] AS {name}" for name, position in UTILIZATION_FIELDS.items()
)
UTILIZATION_EXTRACT = f"""
SELECT line_id, data_year, {_FIELD_PROJECTIONS}
FROM (SELECT *, {CSV_FIELDS} AS f FROM utilization_csv)
WHERE f[18] IN {THERAPY_CODES}"""

CURATION_RUN = f"""
WITH listed AS ({EXCLUSION_SUMMARY}), used AS (
    SELECT count(*) AS total_records, count(DISTINCT rndrng_npi) AS unique_providers,
           count(DISTINCT rndrng_npi) FILTER (is_excluded) AS excluded_providers,
           count(DISTINCT data_year) AS years_covered
    FROM (SELECT *, {_IS_EXCLUDED} AS is_excluded FROM ({UTILIZATION_EXTRACT}))
)
SELECT 'exclusions' AS dataset, metric, amount
FROM (UNPIVOT listed ON total_records, therapy_related, healthcare_providers INTO NAME metric VALUE amount)
UNION ALL
SELECT 'utilization', metric, amount FROM (UNPIVOT used ON COLUMNS(*) INTO NAME metric VALUE amount)"""

CURATION_LATE_EXCLUSIONS = f"""
WITH practitioners AS (
    SELECT rndrng_npi, sum(trunc({_parse_number_sql("tot_srvcs")})::BIGINT)::BIGINT AS total_services
    FROM ({UTILIZATION_EXTRACT}) WHERE rndrng_npi IS NOT NULL GROUP BY rndrng_npi
), runs AS (
    SELECT run_no, rndrng_npi AS provider_id, total_services, run_no = 2 AS is_screened,
           run_no = 2 AND {_IS_EXCLUDED} AS is_excluded
    FROM practitioners, (VALUES (1), (2)) numbers(run_no)
)
SELECT *, if(is_excluded, 'Critical', 'Low') AS risk_level,
       count(*) FILTER (is_excluded) OVER (PARTITION BY run_no) AS excluded_providers
FROM runs"""
