-- Each patient, name and record number, with one flag per test-record rule.
WITH named AS (
    SELECT coalesce(pat_id1, 0) AS pat_id1,
           concat(trim(last_name, ' '), ', ', trim(first_name, ' '),
                  ' ' || nullif(left(trim(middle_name, ' '), 1), '') || '.') AS pat_name,
           unnest(CASE WHEN len(mrns) > 0 THEN mrns ELSE [NULL::VARCHAR] END) AS mrn
    FROM patient
)
SELECT DISTINCT pat_id1, mrn, pat_name,
       pat_id1 IN (0, 123456) AS by_id,
       lower(rtrim(pat_name, ' ')) = 'demo, person' AS by_name,
       EXISTS (
           SELECT 1
           FROM unnest(['%physics%', '%test,%', '%, test', '%do not%', '%meeting%', '%phantom%',
                        'zz%', 'xx%', 'xvi %', '%daily_qa%', '%igrt qa%', '%imaging qa%',
                        '%dosimetry%']) AS patterns(pattern)
           WHERE lower(rtrim(pat_name, ' ')) LIKE pattern
       ) AS by_pattern,
       coalesce(rtrim(mrn, ' ') = '4242', false) AS by_mrn_list,
       coalesce(regexp_matches(mrn, '[A-Za-z]'), false) AS by_mrn_letter,
       coalesce(rtrim(mrn, ' ') = '', false) AS by_mrn_blank
FROM named
