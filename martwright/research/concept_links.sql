-- The valid links between concepts that exist.
SELECT DISTINCT concept_id AS source, link.target_id AS target, link.relationship_id
FROM (SELECT concept_id, unnest(links) AS link FROM concept)
WHERE link.invalid_reason IS NULL AND link.target_id IN (SELECT concept_id FROM concept)
