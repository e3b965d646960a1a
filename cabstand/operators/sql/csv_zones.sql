WITH split AS (
    SELECT regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written
    FROM zone_csv_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines WHERE raw_line <> '')
      AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){4}')
), unquoted AS (
    SELECT [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN written] AS texts FROM split
), nulled AS (
    SELECT [if(x IN ('', 'NA', 'N/A'), NULL, x) FOR x IN texts] AS f FROM unquoted
)
SELECT TRY_CAST(f[1] AS BIGINT) AS locationid, f[2] AS borough, f[3] AS zone_name,
       f[4] AS service_zone
FROM nulled
WHERE f[1] IS NULL OR regexp_full_match(f[1], '-?[0-9]{1,18}')
