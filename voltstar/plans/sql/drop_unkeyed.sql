WITH {{_clean_consumption}}, {{_disco_keys}}
SELECT c.return_id, dd.date_key, dk.disco_key, ck.class_key, bk.band_key
FROM clean_consumption c
JOIN date_dim dd ON c.record_date = dd.full_date
JOIN disco_dim dk ON c.disco = dk.disco_name
LEFT JOIN class_dim ck ON c.customer_class = ck.class_name
LEFT JOIN band_dim bk ON c.tariff_band = bk.band_name
