CASE disco
  WHEN 'Abuja DisCo' THEN 'North Central' WHEN 'Jos DisCo' THEN 'North Central'
  WHEN 'Kaduna DisCo' THEN 'North West' WHEN 'Kano DisCo' THEN 'North West'
  WHEN 'Yola DisCo' THEN 'North East'
  WHEN 'Eko DisCo' THEN 'South West' WHEN 'Ikeja DisCo' THEN 'South West' WHEN 'Ibadan DisCo' THEN 'South West'
  WHEN 'Enugu DisCo' THEN 'South East'
  WHEN 'Port Harcourt DisCo' THEN 'South South' WHEN 'Benin DisCo' THEN 'South South'
END
