WITH banded AS (
    SELECT *,
           CASE WHEN l_discount = 0 THEN 'none'
                WHEN l_discount > 0 AND l_discount < 0.05::DOUBLE THEN 'low'
                WHEN l_discount >= 0.05::DOUBLE AND l_discount <= 1 THEN 'high'
                ELSE 'invalid' END AS discount_band
    FROM lineitem
)
SELECT l_orderkey, l_linenumber,
       CASE WHEN discount_band <> 'invalid' AND isfinite(l_extendedprice)
            THEN l_extendedprice * (1 - l_discount) END AS net_price,
       discount_band
FROM banded
