-- Handoffs per provider and weighted PageRank after 20 iterations.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT provider_id,
           lag(provider_id) OVER (PARTITION BY pat_id1 ORDER BY appt_dttm, provider_id) AS sender
    FROM (SELECT DISTINCT pat_id1, appt_dttm, provider_id FROM $visits_mart
          WHERE visit_key IS NOT NULL AND provider_id IS NOT NULL)
), handoffs AS MATERIALIZED (
    SELECT sender, provider_id AS receiver, count(*) AS n
    FROM steps WHERE sender <> provider_id GROUP BY ALL
), providers AS MATERIALIZED (
    SELECT provider_id, count(*) OVER () AS total,
           (SELECT coalesce(sum(n), 0) FROM handoffs WHERE receiver = provider_id)::BIGINT
               AS handoffs_in,
           (SELECT coalesce(sum(n), 0) FROM handoffs WHERE sender = provider_id)::BIGINT
               AS handoffs_out
    FROM (SELECT DISTINCT provider_id FROM steps)
), matrix AS MATERIALIZED (
    SELECT a.provider_id AS sender, b.provider_id AS receiver, a.total,
           if(a.handoffs_out = 0, 1 / a.total, coalesce(h.n, 0) / a.handoffs_out) AS share
    FROM providers a
    JOIN providers b USING (total)
    LEFT JOIN handoffs h ON h.sender = a.provider_id AND h.receiver = b.provider_id
), scores(iteration, provider_id, score) AS (
    SELECT 0, provider_id, 1 / total FROM providers
    UNION ALL
    SELECT iteration + 1, receiver, 0.15::DOUBLE / total + 0.85 * sum(score * share)
    FROM scores JOIN matrix ON sender = provider_id
    WHERE iteration < 20
    GROUP BY iteration, receiver, total
)
SELECT provider_id, handoffs_in, handoffs_out, score
FROM providers JOIN scores USING (provider_id)
WHERE iteration = 20
