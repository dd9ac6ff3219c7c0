WITH split AS (
    SELECT DISTINCT file_name, line_no, raw_line,
           [trim(CASE WHEN field ^@ '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ' ')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM partner_files
), judged AS (
    SELECT file_name,
           CASE WHEN line_no = 1 THEN NULL
                WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){5}') THEN 'malformed'
                WHEN fields[1] = '' THEN 'ref'
                WHEN NOT regexp_full_match(fields[2], '\d{4}-\d\d-\d\d')
                    OR NOT coalesce(try_cast(fields[2] AS DATE) >= DATE '0001-01-01', false) THEN 'date'
                WHEN NOT regexp_full_match(fields[3], '\d{1,9}') OR try_cast(fields[3] AS INTEGER) = 0 THEN 'quantity'
                WHEN NOT regexp_full_match(fields[4], '-?\d{1,10}(\.\d\d?)?') THEN 'amount'
                ELSE 'valid' END AS verdict
    FROM split
)
SELECT file_name,
       count(verdict) AS n_lines,
       count(*) FILTER (verdict = 'malformed') AS n_malformed,
       count(*) FILTER (verdict = 'ref') AS n_bad_ref,
       count(*) FILTER (verdict = 'date') AS n_bad_date,
       count(*) FILTER (verdict = 'quantity') AS n_bad_quantity,
       count(*) FILTER (verdict = 'amount') AS n_bad_amount,
       count(*) FILTER (verdict = 'valid') AS n_valid
FROM judged
GROUP BY file_name
