-- Real patients with their latest demographics and their first and last day of activity.
WITH days AS (
    SELECT pat_id1, appt_date AS day FROM $visits_mart
    UNION ALL SELECT pat_id1, appt_date FROM $charges_mart
    UNION ALL SELECT pat_id1, adm_date FROM $drugs_mart
    UNION ALL SELECT pat_id1, obs_dttm::DATE FROM $assessments_mart
), latest AS (
    SELECT DISTINCT ON (pat_id1) * FROM demographics
    ORDER BY edit_dttm DESC NULLS LAST, demo_id DESC
)
SELECT pat_id1, birth_dttm::DATE AS birth_date, sex AS sex_source_value,
       coalesce(concept_id, 0) AS gender_concept_id,
       min(day) AS period_start, max(day) AS period_end
FROM $real_patients
LEFT JOIN latest USING (pat_id1)
LEFT JOIN days USING (pat_id1)
LEFT JOIN $lowest_concepts ON vocabulary_id = 'Gender' AND source_code = lower(rtrim(sex, ' '))
GROUP BY ALL
