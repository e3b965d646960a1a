WITH cells AS (
    SELECT file_name, record_no, unnest(range(len(fields)))::INTEGER AS column_no,
           unnest(string_split(header, ',')) AS column_name, unnest(fields) AS field
    FROM csv_records
    WHERE len(fields) = len(string_split(header, ','))
)
SELECT file_name, column_no, column_name, count(v) AS value_count,
       CASE WHEN count(v) = 0 THEN 'void'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(v IS NOT DISTINCT FROM
                strftime(try_strptime(v, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            ) THEN 'timestamp_ntz'
            ELSE 'string' END AS inferred_type
FROM (SELECT *, if(record_no < 0 OR field IN ('', 'NA', 'N/A'), NULL, field) AS v FROM cells)
GROUP BY 1, 2, 3
