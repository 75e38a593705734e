WITH {{_clean_consumption}}, {{_disco_keys}}, {{_consumption_fact}},
cell AS (
  SELECT k.disco_name, d.year, CAST(sum(f.loss_rate_pct) AS DOUBLE) / count(f.loss_rate_pct) AS v
  FROM consumption_fact f JOIN date_dim d USING (date_key) JOIN disco_dim k USING (disco_key)
  GROUP BY k.disco_name, d.year
)
SELECT disco_name,
       max(v) FILTER (WHERE year = 2019) AS y2019, max(v) FILTER (WHERE year = 2020) AS y2020,
       max(v) FILTER (WHERE year = 2021) AS y2021, max(v) FILTER (WHERE year = 2022) AS y2022,
       max(v) FILTER (WHERE year = 2023) AS y2023, max(v) FILTER (WHERE year = 2024) AS y2024
FROM cell GROUP BY disco_name
