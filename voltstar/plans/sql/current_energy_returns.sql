WITH {{_energy_versions}}
SELECT * EXCLUDE (first_rn, last_rn) FROM versions WHERE last_rn = 1
