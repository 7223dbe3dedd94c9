-- The measures on which patients are segmented.
SELECT pat_id1, count(DISTINCT visit_key) AS visit_days,
       count(DISTINCT visit_key) FILTER (facility_id IN (89, 102)) AS radiation_days,
       (SELECT count(DISTINCT adm_start_dttm::DATE) FROM $described_administrations
        WHERE pat_id1 = v.pat_id1) AS drug_days,
       (max(appt_date) - min(appt_date))::INT AS span_days
FROM $visits_mart v
WHERE visit_key IS NOT NULL
GROUP BY pat_id1
