-- Records and persons under every concept that covers any record.
WITH RECURSIVE covers AS (
    SELECT concept_id AS class, concept_id FROM concept
    UNION
    SELECT target, concept_id FROM covers JOIN $concept_links ON source = class
    WHERE relationship_id = 'Is a'
), exposures AS (
    SELECT DISTINCT rxa_set_id, pat_id1, adm_start_dttm, greatest(adm_start_dttm, adm_end_dttm),
           adm_amount, adm_units, adm_route, ordering_provider_id,
           CASE WHEN adm_code = 0 THEN 'Supply' WHEN rxnorm_code_value IS NOT NULL THEN 'RxNorm'
                WHEN cvx_code_value IS NOT NULL THEN 'CVX' ELSE 'Local' END AS vocabulary,
           if(adm_code = 0, prs_id::TEXT,
              coalesce(rxnorm_code_value, cvx_code_value, adm_code::TEXT)) AS code
    FROM $drugs_mart WHERE pat_id1 IN $real_patients
), recorded AS (
    SELECT pat_id1, vocabulary, code FROM exposures
    UNION ALL SELECT pat_id1, 'CPT', procedure_code FROM $procedure_occurrence_feed
    UNION ALL SELECT pat_id1, 'Diagnosis', diag_code
              FROM (SELECT DISTINCT * EXCLUDE (visit_key) FROM $diagnoses_mart)
    UNION ALL SELECT pat_id1, 'Assessment', obd_id::TEXT FROM $assessments_mart
)
SELECT class AS concept_id, descendants, count(*) FILTER (class = m.concept_id) AS own_records,
       count(*) AS records, count(DISTINCT pat_id1) AS persons
FROM recorded
JOIN $lowest_concepts m ON vocabulary_id = vocabulary AND source_code = lower(rtrim(code, ' '))
JOIN (SELECT *, count(*) OVER (PARTITION BY class) - 1 AS descendants FROM covers)
     USING (concept_id)
WHERE m.concept_id <> 0
GROUP BY class, descendants
