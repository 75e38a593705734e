WITH {{_clean_renewable}}
SELECT * FROM clean_renewable
