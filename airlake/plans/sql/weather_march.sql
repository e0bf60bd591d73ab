-- Daily temperatures of postal code 'ZQ 1AB' in the US for 1-31 March 2023 (the year before 2024-06-01).
SELECT postal_code, country, date_valid_std, min_temperature_air_2m_f, avg_temperature_air_2m_f, max_temperature_air_2m_f
FROM weather_history
WHERE postal_code = 'ZQ 1AB' AND country = 'US'
  AND date_valid_std BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'
ORDER BY date_valid_std
