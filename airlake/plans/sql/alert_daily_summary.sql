-- Per day of the schedule with failing ticks: ticks, triggered, quiet and failed.
WITH ticks AS (
    SELECT k, TIMESTAMP '2023-03-01 00:00:00' + k * INTERVAL 1 MINUTE AS t FROM range(1, 10081) r(k)
),
marked AS (
    SELECT k, t, t BETWEEN TIMESTAMP '2023-03-02 10:00:00' AND TIMESTAMP '2023-03-02 10:09:00' AS failed FROM ticks
),
succeeded AS (
    SELECT k, t, coalesce(lag(t) OVER (ORDER BY k), TIMESTAMP '2023-03-01 00:00:00') AS since FROM marked WHERE NOT failed
),
hits AS (
    SELECT DISTINCT k FROM succeeded s JOIN monitored_values v
      ON v.value > 100 AND v.record_timestamp BETWEEN s.since AND s.t AND v.inserted_at <= s.t
),
history AS (
    SELECT m.t AS scheduled_time,
           CASE WHEN m.failed THEN 'FAILED' WHEN h.k IS NOT NULL THEN 'TRIGGERED' ELSE 'CONDITION_FALSE' END AS state
    FROM marked m LEFT JOIN hits h USING (k)
)
SELECT CAST(scheduled_time AS DATE) AS day, count(*) AS ticks,
       count(*) FILTER (WHERE state = 'TRIGGERED') AS triggered,
       count(*) FILTER (WHERE state = 'CONDITION_FALSE') AS quiet,
       count(*) FILTER (WHERE state = 'FAILED') AS failed
FROM history GROUP BY 1
