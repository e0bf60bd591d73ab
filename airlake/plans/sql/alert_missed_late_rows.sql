-- Values over 100 that arrived after every tick whose closed interval holds their timestamp.
WITH ticks AS (
    SELECT k, TIMESTAMP '2023-03-01 00:00:00' + k * INTERVAL 1 MINUTE AS t
    FROM range(1, 10081) r(k)
)
SELECT v.id, v.value, v.record_timestamp, v.inserted_at
FROM monitored_values v
WHERE v.value > 100
  AND v.record_timestamp BETWEEN TIMESTAMP '2023-03-01 00:00:00' AND TIMESTAMP '2023-03-08 00:00:00'
  AND NOT EXISTS (
      SELECT 1 FROM ticks
      WHERE v.record_timestamp BETWEEN t - INTERVAL 1 MINUTE AND t AND v.inserted_at <= t
  )
