"""DuckDB reference queries for the ``network`` jobs whose output can be expressed in SQL over the input tables."""

PROVIDER_GRAPH = """
SELECT least(source_id, target_id) AS src, greatest(source_id, target_id) AS dst,
       if(isfinite(weight) AND weight > 0, weight, 1) AS weight, coalesce(relationship, 'unknown') AS relationship
FROM network_edges
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY edge_id DESC) = 1"""

VERTICES = """
SELECT provider_id FROM providers UNION SELECT source_id FROM network_edges UNION SELECT target_id FROM network_edges"""

PROVIDER_DEGREES = f"""
SELECT provider_id, count(weight) AS degree, coalesce(sum(weight), 0) AS weighted_degree,
       count(weight) = 0 AS is_isolated, provider_id IN (SELECT provider_id FROM providers) AS is_listed
FROM ({VERTICES})
LEFT JOIN (SELECT unnest([src, dst]) AS provider_id, weight FROM ({PROVIDER_GRAPH})) USING (provider_id)
GROUP BY provider_id"""

CLUSTERING_COEFF = f"""
WITH scaled AS (
    SELECT src, dst, weight / max(weight) OVER () AS w FROM ({PROVIDER_GRAPH})
), arcs AS (
    SELECT src, dst, w FROM scaled WHERE src <> dst UNION ALL SELECT dst, src, w FROM scaled WHERE src <> dst
), closed AS (
    SELECT a.src AS provider_id, count(*) // 2 AS found, sum(cbrt(a.w * b.w * c.w)) AS twice
    FROM arcs a JOIN arcs b ON b.src = a.dst JOIN arcs c ON c.src = b.dst AND c.dst = a.src
    GROUP BY a.src
)
SELECT provider_id, coalesce(d, 0) AS neighbours, coalesce(found, 0) AS triangles,
       coalesce(twice / (d * (d - 1)), 0) AS clustering_coeff
FROM ({VERTICES})
LEFT JOIN (SELECT src AS provider_id, count(*) AS d FROM arcs GROUP BY src) USING (provider_id)
LEFT JOIN closed USING (provider_id)"""

SHARED_PATIENT_EDGES = """
WITH visits AS (
    SELECT DISTINCT patient_id, provider_id FROM claims
), shared AS (
    SELECT a.provider_id AS src, b.provider_id AS dst, count(*) AS shared_patients
    FROM visits a JOIN visits b ON a.patient_id = b.patient_id AND a.provider_id < b.provider_id
    GROUP BY ALL
)
SELECT src, dst, shared_patients,
       EXISTS (FROM network_edges WHERE source_id = src AND target_id = dst)
           OR EXISTS (FROM network_edges WHERE source_id = dst AND target_id = src) AS is_reported
FROM shared"""

EXCLUSION_NETWORK_EXPOSURE = f"""
WITH RECURSIVE arcs AS (
    SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS neighbour, weight FROM ({PROVIDER_GRAPH}) WHERE src <> dst
), excluded AS (
    SELECT provider_id AS id FROM ({VERTICES})
    WHERE nullif(trim(provider_id, ' \t\n\v\f\r'), '') IN (SELECT trim(npi, ' \t\n\v\f\r') FROM exclusions)
), reached(id, hops, source) USING KEY (id) AS (
    SELECT id, 0, id FROM excluded
    UNION
    SELECT neighbour, min(hops) + 1, min(source) FROM reached JOIN arcs USING (id)
    WHERE neighbour NOT IN (SELECT id FROM recurring.reached) GROUP BY neighbour
), ties AS (
    SELECT a.id, count(e.id) AS found, sum(if(e.id IS NULL, 0, weight)) / sum(weight) AS share
    FROM arcs a LEFT JOIN excluded e ON e.id = a.neighbour GROUP BY a.id
)
SELECT provider_id, hops IS NOT DISTINCT FROM 0 AS is_excluded, hops, source AS nearest_excluded_id,
       coalesce(found, 0) AS excluded_neighbours, coalesce(share, 0) AS excluded_weight_share
FROM ({VERTICES}) LEFT JOIN reached ON reached.id = provider_id LEFT JOIN ties ON ties.id = provider_id"""
