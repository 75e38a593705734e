SELECT CAST(k AS INTEGER) AS disco_key, name AS disco_name, region, hq AS headquarters, states AS states_covered,
       CAST(2013 AS SMALLINT) AS privatised_year, CAST(NULL AS VARCHAR) AS license_number, TRUE AS is_active
FROM (VALUES
  (1, 'Abuja DisCo', 'North Central', 'Abuja', 'FCT, Niger, Nasarawa, Kogi'),
  (2, 'Benin DisCo', 'South South', 'Benin City', 'Edo, Delta, Ondo'),
  (3, 'Eko DisCo', 'South West', 'Lagos', 'Lagos (South)'),
  (4, 'Enugu DisCo', 'South East', 'Enugu', 'Enugu, Ebonyi, Anambra, Abia'),
  (5, 'Ibadan DisCo', 'South West', 'Ibadan', 'Oyo, Ogun, Osun, Kwara'),
  (6, 'Ikeja DisCo', 'South West', 'Ikeja', 'Lagos (North)'),
  (7, 'Jos DisCo', 'North Central', 'Jos', 'Plateau, Benue, Nassarawa'),
  (8, 'Kaduna DisCo', 'North West', 'Kaduna', 'Kaduna, Kebbi, Sokoto, Zamfara'),
  (9, 'Kano DisCo', 'North West', 'Kano', 'Kano, Jigawa, Katsina'),
  (10, 'Port Harcourt DisCo', 'South South', 'Port Harcourt', 'Rivers, Bayelsa, Akwa Ibom, Cross River'),
  (11, 'Yola DisCo', 'North East', 'Yola', 'Adamawa, Taraba, Borno, Yobe, Gombe')
) t(k, name, region, hq, states)
