-- The lowest id that each valid record can reach through shared record numbers.
WITH RECURSIVE valid AS MATERIALIZED (
    SELECT pat_id1, rtrim(mrn, ' ') AS mrn FROM $patients_mart WHERE is_valid = 'Y'
), reach(pat_id1, other) AS (
    SELECT pat_id1, pat_id1 FROM valid
    UNION
    SELECT r.pat_id1, b.pat_id1
    FROM reach r JOIN valid a ON a.pat_id1 = r.other JOIN valid b ON b.mrn = a.mrn
)
SELECT pat_id1, min(other) AS person_id, count(DISTINCT other) AS records
FROM reach
GROUP BY pat_id1
