SELECT o_orderkey, o_totalprice, price_band, band_low::BIGINT AS band_low, band_high::BIGINT AS band_high
FROM orders
LEFT JOIN (
    VALUES ('small', 0, 10000), ('medium', 10000, 100000), ('large', 100000, 300000), ('top', 300000, 1000000)
) AS bands (price_band, band_low, band_high) ON o_totalprice >= band_low AND o_totalprice < band_high
