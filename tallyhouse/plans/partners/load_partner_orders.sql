WITH split AS (
    SELECT DISTINCT file_name, line_no, received_at,
           [trim(CASE WHEN field ^@ '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ' ')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM partner_files
    WHERE line_no <> 1 AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){5}')
)
SELECT fields[1] AS order_ref,
       try_cast(fields[2] AS DATE) AS order_date,
       try_cast(fields[3] AS INTEGER) AS quantity,
       try_cast(fields[4] AS DECIMAL(12, 2)) AS amount,
       nullif(fields[5], '') AS note,
       file_name, line_no
FROM split
WHERE order_ref <> ''
  AND regexp_full_match(fields[2], '\d{4}-\d\d-\d\d') AND order_date >= DATE '0001-01-01'
  AND regexp_full_match(fields[3], '\d{1,9}') AND quantity > 0
  AND regexp_full_match(fields[4], '-?\d{1,10}(\.\d\d?)?')
QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
