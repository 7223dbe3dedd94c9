-- Each code's standard concepts, by a breadth-first search that stops at them.
WITH RECURSIVE standard AS (
    SELECT concept_id AS reached, domain_id FROM concept
    WHERE standard_concept = 'S' AND invalid_reason IS NULL
), steps AS MATERIALIZED (
    FROM $concept_links
    WHERE relationship_id IN ('Maps to', 'Replaced by')
      AND source NOT IN (SELECT reached FROM standard)
), walk(concept_id, reached, hops) USING KEY (concept_id, reached) AS (
    SELECT concept_id, concept_id, 0 FROM concept
    UNION
    SELECT w.concept_id, target, hops + 1 FROM walk w JOIN steps ON source = w.reached
    WHERE NOT EXISTS (FROM recurring.walk r WHERE r.concept_id = w.concept_id AND r.reached = target)
)
SELECT vocabulary_id, lower(rtrim(concept_code, ' ')) AS source_code,
       coalesce(s.reached, 0) AS concept_id, s.domain_id, min(hops) AS hops
FROM concept LEFT JOIN (FROM walk JOIN standard USING (reached)) s USING (concept_id)
WHERE vocabulary_id IS NOT NULL AND source_code <> ''
GROUP BY vocabulary_id, source_code, s.reached, s.domain_id
QUALIFY s.reached IS NOT NULL OR count(*) OVER (PARTITION BY vocabulary_id, source_code) = 1
