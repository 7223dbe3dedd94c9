-- Null, blank, distinct and most-frequent counts of every column of the three fact sources.
WITH declared AS (
    SELECT 'vw_schedule' AS table_name, column_name, column_type FROM (DESCRIBE vw_schedule)
    UNION ALL SELECT 'charge', column_name, column_type FROM (DESCRIBE charge)
    UNION ALL SELECT 'pharm_adm', column_name, column_type FROM (DESCRIBE pharm_adm)
), cells AS (
    SELECT 'vw_schedule' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM vw_schedule)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'charge', * FROM (SELECT COLUMNS(*)::VARCHAR FROM charge)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'pharm_adm', * FROM (SELECT COLUMNS(*)::VARCHAR FROM pharm_adm)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
       count(cell) AS distinct_values,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows,
       if(column_type = 'VARCHAR', coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0), NULL)::BIGINT
           AS blank_rows,
       if(column_type = 'VARCHAR', count(DISTINCT lower(rtrim(cell, ' '))), NULL) AS folded_values
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
