SELECT return_id, disco, energy_injected_mwh, state FROM energy_returns
