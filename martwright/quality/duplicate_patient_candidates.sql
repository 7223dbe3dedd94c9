-- Real patients with equal first names and last names at most one edit apart.
-- The edit test is spelt out because DuckDB's levenshtein counts bytes, not characters.
WITH valid AS MATERIALIZED (SELECT * FROM $patients_mart WHERE is_valid = 'Y'),
named AS (
    SELECT pat_id1, lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS name
    FROM patient
    WHERE pat_id1 IN (SELECT pat_id1 FROM valid) AND given <> '' AND name <> ''
), cuts AS (
    SELECT a.pat_id1 AS pat_id_a, b.pat_id1 AS pat_id_b, a.name AS x, b.name AS y,
           unnest(range(greatest(length(a.name), length(b.name)))) AS cut
    FROM named a JOIN named b ON a.given = b.given AND a.pat_id1 < b.pat_id1
    WHERE abs(length(a.name) - length(b.name)) <= 1
)
SELECT pat_id_a, pat_id_b, min((x <> y)::INT) AS edits,
       EXISTS (SELECT 1 FROM valid p JOIN valid q ON rtrim(p.mrn, ' ') = rtrim(q.mrn, ' ')
               WHERE p.pat_id1 = pat_id_a AND q.pat_id1 = pat_id_b) AS shares_mrn
FROM cuts
WHERE left(x, cut) = left(y, cut)
  AND substr(x, cut + if(length(x) < length(y), 1, 2))
    = substr(y, cut + if(length(y) < length(x), 1, 2))
GROUP BY pat_id_a, pat_id_b
