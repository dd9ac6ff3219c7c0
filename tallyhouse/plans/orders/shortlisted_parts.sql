SELECT p_partkey, p_name, p_brand, p_type, p_size
FROM part
WHERE p_size BETWEEN 10 AND 30
  AND p_type IN ('ECONOMY', 'PROMO', 'STANDARD')
  AND (starts_with(p_name, 'red ') OR ends_with(p_name, 'gear'))
  AND p_brand IS DISTINCT FROM 'Brand#13'
