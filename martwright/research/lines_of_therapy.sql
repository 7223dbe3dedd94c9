-- For every dosing day, the line that would start on it; then the chain from each first day.
WITH RECURSIVE given AS MATERIALIZED (
    SELECT DISTINCT pat_id1, adm_start_dttm::DATE AS day,
           lower(trim(drug_generic_name, ' ')) AS ingredient
    FROM $described_administrations
    WHERE lower(rtrim(drug_type, ' ')) = 'anticancer' AND ingredient <> ''
      AND pat_id1 IN $real_patients
), days AS MATERIALIZED (
    SELECT a.pat_id1, a.day, list_sort(list(DISTINCT b.ingredient)) AS regimen,
           a.day - lag(a.day) OVER (PARTITION BY a.pat_id1 ORDER BY a.day) AS pause
    FROM given a JOIN given b ON a.pat_id1 = b.pat_id1 AND b.day BETWEEN a.day AND a.day + 28
    GROUP BY a.pat_id1, a.day
), possible AS MATERIALIZED (
    SELECT a.*, (SELECT min(day) FROM given JOIN days b USING (pat_id1, day)
                 WHERE pat_id1 = a.pat_id1 AND day > a.day
                   AND (b.pause > 90 OR NOT list_contains(a.regimen, ingredient))) AS next_day
    FROM days a
), lines AS (
    SELECT *, 1 AS line_number FROM possible WHERE pause IS NULL
    UNION ALL
    SELECT p.*, line_number + 1 FROM lines l
    JOIN possible p ON p.pat_id1 = l.pat_id1 AND p.day = l.next_day
)
SELECT l.pat_id1, line_number, l.day AS start_date, max(d.day) AS end_date,
       count(*) AS dosing_days, l.regimen,
       CASE WHEN l.pause IS NULL THEN 'first' WHEN l.pause > 90 THEN 'gap' ELSE 'new_drug' END
           AS start_reason
FROM lines l
JOIN days d ON d.pat_id1 = l.pat_id1 AND d.day >= l.day AND coalesce(d.day < l.next_day, true)
GROUP BY ALL
