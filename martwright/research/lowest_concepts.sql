-- The one concept under which the research model files each code.
SELECT vocabulary_id, source_code, min(concept_id) AS concept_id FROM $standard_concept_map
GROUP BY vocabulary_id, source_code
