SELECT CAST(k AS INTEGER) AS disco_key, name AS disco_name
FROM (VALUES (1, 'Abuja DisCo'), (2, 'Benin DisCo'), (3, 'Eko DisCo'), (4, 'Enugu DisCo'), (5, 'Ibadan DisCo'),
             (6, 'Ikeja DisCo'), (7, 'Jos DisCo'), (8, 'Kaduna DisCo'), (9, 'Kano DisCo'),
             (10, 'Port Harcourt DisCo'), (11, 'Yola DisCo')) t(k, name)
