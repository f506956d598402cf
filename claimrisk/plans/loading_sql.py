"""DuckDB reference queries that compute the expected output of the ``loading`` jobs from the input tables."""

from claimrisk.plans.claims_sql import LATEST_CLAIMS
from claimrisk.schemas import REQUIRED_CLAIM_COLUMNS, CLAIMS, MONEY

_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'

# Splits the CSV record in raw_line into a list of fields; evaluates to null if the quoting is invalid.
CSV_FIELDS = f"""
if(regexp_full_match(raw_line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'),
   [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
    FOR f IN regexp_extract_all(',' || raw_line, ',{_CSV_FIELD_PATTERN}', 1)],
   NULL)"""

_DATE_PATTERN = "([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}"
_TYPE_FORMATS = {
    "string": ("VARCHAR", "(?s).*"),
    "int": ("INT", "-?[0-9]+"),
    "bigint": ("BIGINT", "-?[0-9]+"),
    MONEY: (MONEY, r"-?[0-9]+(\.[0-9][0-9]?)?"),
    "boolean": ("BOOLEAN", "(?i)true|false"),
    "date": ("DATE", _DATE_PATTERN),
    "timestamp_ntz": (
        "TIMESTAMP",
        _DATE_PATTERN + " ([01][0-9]|2[0-3])(:[0-5][0-9]){2}",
    ),
}
_CAST_EXPRS = ",\n".join(
    f"if(regexp_full_match(f[{i}], '{_TYPE_FORMATS[dtype][1]}'), try_cast(f[{i}] AS {_TYPE_FORMATS[dtype][0]}), NULL) {name}"
    for i, (name, dtype) in enumerate(CLAIMS.items(), start=1)
)
_PARSE_ERROR_CONDITION = " OR ".join(
    f"(f[{i}] IS NULL) <> ({name} IS NULL)" for i, name in enumerate(CLAIMS, start=1)
)
_ACCEPTED_COLUMN_EXPRS = ", ".join(
    f"if(reject_reason IS NULL, {name}, NULL) AS {name}" for name in CLAIMS
)

CLAIMS_CSV_LOAD = f"""
WITH split AS (
    SELECT line_id, {CSV_FIELDS} AS f FROM claims_csv WHERE raw_line <> '' AND NOT starts_with(raw_line, 'claim_id,')
), typed AS (
    SELECT line_id, f, {_CAST_EXPRS} FROM split
), judged AS (
    SELECT *, CASE WHEN len(f) IS DISTINCT FROM 27 THEN 'shape'
                   WHEN {_PARSE_ERROR_CONDITION} THEN 'value'
                   WHEN claim_id IS NULL OR received_at IS NULL THEN 'key' END AS reject_reason
    FROM typed
)
SELECT line_id, reject_reason, {_ACCEPTED_COLUMN_EXPRS} FROM judged"""

CLAIMS_UPSERT = f"""
WITH versions AS (
    SELECT * FROM ({LATEST_CLAIMS})
    UNION ALL BY NAME SELECT * FROM ({CLAIMS_CSV_LOAD}) WHERE reject_reason IS NULL
)
SELECT claim_id, received_at, {", ".join(REQUIRED_CLAIM_COLUMNS)},
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN claim_id IN (SELECT claim_id FROM claims) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM versions
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, line_id DESC NULLS LAST) = 1"""

SOURCE_FILES_EXPORT = """
SELECT provider_id, nullif(provider_name, '') AS provider_name, nullif(credential, '') AS credential,
       nullif(state, '') AS state, nullif(city, '') AS city, nullif(zip_code, '') AS zip_code,
       years_in_practice, is_fraud, fraud_ring_id, fraud_type, nullif(entity_type, '') AS entity_type, num_locations,
       (SELECT count(*) FROM claims c WHERE c.provider_id = p.provider_id) AS claim_rows,
       (SELECT coalesce(sum(billed_amount), 0)::DECIMAL(28, 2) FROM claims c WHERE c.provider_id = p.provider_id)
           AS total_billed,
       (SELECT count(DISTINCT patient_id) FROM claims c JOIN patients USING (patient_id)
        WHERE c.provider_id = p.provider_id) AS listed_patients,
       (SELECT count(*) FROM network_edges WHERE source_id = p.provider_id) AS edge_rows
FROM providers p"""
