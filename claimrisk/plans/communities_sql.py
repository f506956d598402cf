"""DuckDB SQL reference queries over the input tables for the non-iterative jobs in ``communities``."""

from claimrisk.plans.network_sql import PROVIDER_DEGREES, PROVIDER_GRAPH
from claimrisk.plans.screening_sql import SCREENED_PROVIDERS

COMMUNITY_FRAUD_STATS = """
SELECT zip_code AS community_id, count(*) AS community_size, count(*) FILTER (is_fraud) AS fraud_count,
       fraud_count / community_size AS fraud_rate,
       10 * fraud_count > 3 * community_size AND community_size >= 3 AS is_suspicious
FROM providers WHERE zip_code IS NOT NULL GROUP BY zip_code"""

RANK_COMMUNITIES = f"""
WITH rates AS (
    SELECT *, 1000 * fraud_count // community_size AS whole, 2 * (1000 * fraud_count % community_size) AS rest,
           whole + if(rest = community_size, whole % 2, (rest > community_size)::INT) AS thousandths
    FROM ({COMMUNITY_FRAUD_STATS}) WHERE community_size > 1
)
SELECT community_id, row_number() OVER (ORDER BY thousandths DESC, community_id)::INT AS item_no, community_size,
       (thousandths * 0.001)::DECIMAL(4, 3) AS fraud_rate, ((thousandths + 5) // 10)::INT AS fraud_pct,
       (SELECT array_to_string(list(provider_id ORDER BY provider_id)[:20], ',')
        FROM providers WHERE zip_code = community_id) AS member_ids
FROM rates
QUALIFY item_no <= 20"""

COMMUNITY_EDGES = f"""
SELECT a.zip_code AS community_id, src, dst, weight, relationship
FROM ({PROVIDER_GRAPH}) JOIN providers a ON a.provider_id = src JOIN providers b ON b.provider_id = dst
WHERE a.zip_code = b.zip_code"""

RELATIONSHIP_MIX = f"SELECT community_id, relationship, count(*) AS edge_count FROM ({COMMUNITY_EDGES}) GROUP BY ALL"

COMMUNITY_COHESION = f"""
WITH inside AS ({COMMUNITY_EDGES}), arcs AS (
    SELECT src, dst FROM inside WHERE src <> dst UNION ALL SELECT dst, src FROM inside WHERE src <> dst
), clustering AS (
    SELECT a.src AS provider_id, count(c.src) / count(*) AS linked
    FROM arcs a JOIN arcs b ON b.src = a.src AND a.dst < b.dst LEFT JOIN arcs c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src
), sized AS (
    SELECT zip_code AS community_id, count(*) AS s, avg(coalesce(linked, 0)) AS avg_clustering
    FROM providers LEFT JOIN clustering USING (provider_id) WHERE zip_code IS NOT NULL GROUP BY zip_code
)
SELECT community_id, s AS community_size, count(src) AS internal_edges,
       if(s > 1, 2 * count(src) / (s * (s - 1)), 0) AS density, avg_clustering
FROM sized LEFT JOIN inside USING (community_id)
GROUP BY community_id, s, avg_clustering"""

NETWORK_SUMMARY = f"""
WITH edges AS ({PROVIDER_GRAPH}), stats AS ({COMMUNITY_FRAUD_STATS}), placed AS (
    SELECT provider_id, weighted_degree, coalesce('given ' || zip_code, 'alone ' || provider_id) AS part
    FROM ({PROVIDER_DEGREES}) LEFT JOIN providers USING (provider_id)
), parts AS (
    SELECT part, sum(weighted_degree) AS k, (SELECT sum(weight) FROM edges) AS m FROM placed GROUP BY part
), inside AS (
    SELECT a.part, sum(weight) AS l
    FROM edges JOIN placed a ON a.provider_id = src JOIN placed b ON b.provider_id = dst AND b.part = a.part
    GROUP BY a.part
)
SELECT (SELECT count(*) FROM placed) AS node_count, (SELECT count(*) FROM edges) AS edge_count,
       (SELECT count(*) FROM stats) AS community_count,
       (SELECT count(*) FROM stats WHERE is_suspicious) AS suspicious_count,
       coalesce(sum(coalesce(l, 0) / m - pow(k / (2 * m), 2)), 0) AS modularity
FROM parts LEFT JOIN inside USING (part)"""

NETWORK_NODES = f"""
SELECT provider_id, coalesce(provider_name, provider_id[:10]) AS provider_name, coalesce(state, 'Unknown') AS state,
       coalesce(is_fraud, false) AS is_fraud, coalesce(ensemble_score, 0) AS ensemble_score,
       zip_code AS community_id, degree
FROM ({PROVIDER_DEGREES}) LEFT JOIN ({SCREENED_PROVIDERS}) USING (provider_id)"""

COMMUNITY_MEMBERS = f"""
SELECT provider_id, community_id,
       row_number() OVER (PARTITION BY community_id ORDER BY ensemble_score DESC, provider_id)::INT AS item_no,
       state, is_fraud, ensemble_score, degree
FROM ({SCREENED_PROVIDERS})
JOIN ({PROVIDER_DEGREES}) USING (provider_id)
JOIN ({COMMUNITY_FRAUD_STATS}) ON community_id = zip_code AND is_suspicious"""
