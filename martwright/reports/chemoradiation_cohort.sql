-- Radiation courses with anticancer doses from a week before their start to their end.
SELECT c.pat_id1, course_number, start_date, min(adm_start_dttm::DATE) AS first_drug_date,
       count(DISTINCT rxa_set_id) AS administrations,
       count(DISTINCT adm_start_dttm::DATE) AS drug_days,
       list_sort(list_distinct(list(nullif(lower(trim(drug_generic_name, ' ')), ''))))
           AS ingredients
FROM $radiation_courses c
JOIN $described_administrations d
  ON d.pat_id1 = c.pat_id1 AND adm_start_dttm::DATE BETWEEN start_date - 7 AND end_date
WHERE lower(rtrim(drug_type, ' ')) = 'anticancer'
GROUP BY c.pat_id1, course_number, start_date
