WITH {{_clean_renewable}}, {{_disco_keys}}, {{_renewable_fact}},
agg AS (
  SELECT CAST(d.year AS SMALLINT) AS year, t.type_name AS renewable_type,
         CAST(sum(f.generation_mwh) AS DOUBLE) AS generation_mwh
  FROM renewable_fact f JOIN date_dim d USING (date_key) JOIN type_dim t USING (type_key)
  GROUP BY d.year, t.type_name
)
SELECT year, renewable_type, generation_mwh,
       100 * generation_mwh / nullif(sum(generation_mwh) OVER (PARTITION BY year), 0) AS share_pct
FROM agg
