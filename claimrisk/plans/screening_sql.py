"""DuckDB reference queries that compute the expected output of the ``screening`` jobs from the input tables."""

from claimrisk.plans.features_sql import PROVIDER_FEATURES

SCREENED_PROVIDERS = """
WITH rules AS (
    SELECT provider_id, sum(billed_amount) AS billed, avg(if(units > 12, 1, 0)) AS long_share,
           avg(if(billed_amount > 300, 1, 0)) AS costly_share, avg(units) AS mean_units
    FROM claims GROUP BY provider_id
), scores AS (
    SELECT providers.*, coalesce(billed, 0)::DECIMAL(28, 2) AS total_billed, coalesce(long_share, 0) AS boosted_score,
           coalesce(costly_share, 0) AS forest_score, coalesce(mean_units, 0) AS anomaly_score
    FROM providers LEFT JOIN rules USING (provider_id)
), ranged AS (
    SELECT *, min(anomaly_score) OVER () AS low, max(anomaly_score) OVER () AS high FROM scores
)
SELECT * EXCLUDE (low, high),
       if(high > low, (anomaly_score - low) / (high - low), 0) AS anomaly_scaled,
       round(0.4 * boosted_score + 0.3 * forest_score + 0.3 * anomaly_scaled, 9) AS ensemble_score,
       CASE WHEN ensemble_score > 0.8 THEN 'Critical' WHEN ensemble_score > 0.6 THEN 'High'
            WHEN ensemble_score > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM ranged"""

ENSEMBLE_RISK_LEVELS = f"""
SELECT provider_id, boosted_score, forest_score, anomaly_score, anomaly_scaled, ensemble_score, risk_level
FROM ({SCREENED_PROVIDERS})"""

TOP_RISK_PROVIDERS = f"""
SELECT provider_id, row_number() OVER (ORDER BY ensemble_score DESC, provider_id)::INT AS item_no,
       state, credential, ensemble_score, risk_level, total_billed, is_fraud
FROM ({SCREENED_PROVIDERS})
QUALIFY item_no <= 10"""

FLAGGED_EXPOSURE = f"""
SELECT count(*) AS total_providers, count(*) FILTER (ensemble_score > 0.6) AS flagged_providers,
       100 * flagged_providers / greatest(total_providers, 1) AS flagged_pct,
       coalesce(sum(total_billed) FILTER (ensemble_score > 0.6), 0)::DECIMAL(28, 2) AS flagged_billed
FROM ({SCREENED_PROVIDERS})"""

RISK_DISTRIBUTION = f"""
SELECT risk_level, count(provider_id) AS provider_count,
       100 * count(provider_id) / greatest((SELECT count(*) FROM providers), 1) AS pct_of_total
FROM (SELECT unnest(['Low', 'Medium', 'High', 'Critical']) AS risk_level)
LEFT JOIN ({SCREENED_PROVIDERS}) USING (risk_level)
GROUP BY risk_level"""

SEARCH_PROVIDERS = f"""
SELECT search_no, provider_id,
       row_number() OVER (PARTITION BY search_no ORDER BY ensemble_score DESC, provider_id)::INT AS item_no,
       state, ensemble_score, risk_level, count(*) OVER (PARTITION BY search_no) AS match_count
FROM ({SCREENED_PROVIDERS})
JOIN (VALUES (1, 'all', ''), (2, 'critical', ''), (3, 'medium', 'ca'), (4, 'all', '77')) asked(search_no, band, part)
  ON band IN ('all', lower(risk_level)) AND (contains(provider_id, part) OR contains(lower(state), part))
QUALIFY item_no <= 50"""

RISK_INDICATORS = f"""
WITH scales(indicator_name, low, width) AS (
    VALUES ('high_reimb_code_ratio', 0, 0.5), ('weekend_billing_ratio', 0, 0.3), ('school_hours_ratio', 0, 0.5),
           ('billed_to_allowed_ratio', 1, 0.5), ('claims_per_patient', 0, 30), ('benfords_deviation', 0, 0.3)
), figures AS (
    UNPIVOT ({PROVIDER_FEATURES}) ON COLUMNS('_ratio$|claims_per_patient|benfords_deviation')
    INTO NAME indicator_name VALUE raw_value
)
SELECT provider_id, indicator_name, raw_value, round(least(greatest(raw_value - low, 0) / width, 1), 9) AS scaled_value,
       CASE WHEN scaled_value > 0.6 THEN 'high' WHEN scaled_value > 0.3 THEN 'medium' ELSE 'low' END AS rating
FROM figures JOIN scales USING (indicator_name)"""

FLAG_ANOMALIES = f"""
WITH scores AS (
    SELECT provider_id, anomaly_score AS score FROM ({SCREENED_PROVIDERS})
), sorted AS (
    SELECT list(score ORDER BY score) AS s, 9 * (count(*) - 1) AS tenths FROM scores
), nearest AS (
    SELECT s[tenths // 10 + 1] AS below, s[(tenths + 9) // 10 + 1] AS above, tenths % 10 / 10 AS part FROM sorted
)
SELECT provider_id, score, cutoff, score - cutoff AS anomaly_score, score > cutoff AS is_anomaly
FROM (SELECT *, (SELECT below + part * (above - below) FROM nearest) AS cutoff FROM scores)"""

CLASSIFICATION_REPORT = f"""
WITH calls AS (
    SELECT if(is_fraud, 'fraud', 'legit') AS truth, if(boosted_score > 0.5, 'fraud', 'legit') AS guess
    FROM ({SCREENED_PROVIDERS})
), classes AS (
    SELECT row_name,
           (SELECT coalesce(avg((truth = guess)::INT), 0) FROM calls WHERE guess = row_name) AS p,
           (SELECT coalesce(avg((truth = guess)::INT), 0) FROM calls WHERE truth = row_name) AS r,
           (SELECT count(*) FROM calls WHERE truth = row_name) AS n
    FROM (VALUES ('fraud'), ('legit')) kinds(row_name)
), figures AS (
    SELECT row_name, p, r, if(p + r > 0, 2 * p * r / (p + r), 0) AS f, n, n / greatest(sum(n) OVER (), 1) AS w
    FROM classes
)
SELECT row_name, p AS precision_score, r AS recall_score, f AS f1_score, n::BIGINT AS support,
       (SELECT coalesce(avg((truth = guess)::INT), 0) FROM calls) AS accuracy
FROM (
    SELECT row_name, p, r, f, n FROM figures
    UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f), sum(n) FROM figures
    UNION ALL SELECT 'weighted_avg', sum(w * p), sum(w * r), sum(w * f), sum(n) FROM figures
)"""

ROC_AUC = """
WITH scores AS (
    UNPIVOT (SELECT hcpcs_code, is_fraud, billed_amount, allowed_amount, units FROM claims WHERE is_fraud IS NOT NULL)
    ON billed_amount, allowed_amount, units INTO NAME score_name VALUE score
), scoped AS (
    SELECT score_name, 'all' AS scope, 'all' AS hcpcs_code, is_fraud, score FROM scores
    UNION ALL SELECT score_name, 'code', hcpcs_code, is_fraud, score FROM scores WHERE hcpcs_code IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER in_order + count(*) OVER in_order) / 2 AS mid_rank
    FROM scoped WINDOW in_order AS (PARTITION BY score_name, scope, hcpcs_code ORDER BY score)
)
SELECT score_name, scope, hcpcs_code, count(*) FILTER (is_fraud) AS positives,
       count(*) FILTER (NOT is_fraud) AS negatives,
       (sum(mid_rank) FILTER (is_fraud) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY score_name, scope, hcpcs_code"""
