SELECT return_id, disco, {{_region_case}} AS region FROM energy_returns
