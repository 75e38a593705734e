WITH {{_clean_consumption}}
SELECT * FROM clean_consumption
