-- Months with both compute and storage cost, running total and what is left of 400.
WITH metering AS (
    SELECT start_time, end_time, warehouse_id, warehouse_name,
           CAST(credits_used AS DECIMAL(38,9)) AS credits_used,
           CAST(credits_used_compute AS DECIMAL(38,9)) AS credits_used_compute,
           CAST(credits_used_cloud_services AS DECIMAL(38,9)) AS credits_used_cloud_services
    FROM warehouse_metering
    UNION ALL
    SELECT start_time, end_time, CAST(NULL AS BIGINT),
           CASE service WHEN 'PIPE' THEN 'SNOWPIPE_SERVICE'
                        WHEN 'CLUSTERING' THEN 'AUTOMATIC_CLUSTERING'
                        WHEN 'VIEW_REFRESH' THEN 'MVIEW_REFRESH' END,
           CAST(sum(credits_used) AS DECIMAL(38,9)), CAST(NULL AS DECIMAL(38,9)), CAST(NULL AS DECIMAL(38,9))
    FROM service_metering
    WHERE service IN ('PIPE', 'CLUSTERING', 'VIEW_REFRESH')
    GROUP BY service, start_time, end_time
),
compute AS (
    SELECT CAST(date_trunc('month', start_time) AS DATE) AS month,
           CAST(sum(credits_used) AS DECIMAL(38,9)) AS total_credits,
           CAST(sum(credits_used) * 3 AS DECIMAL(38,9)) AS total_compute_costs
    FROM metering
    WHERE CAST(date_trunc('month', start_time) AS DATE) >= DATE '2023-01-01'
    GROUP BY 1
),
daily AS (
    SELECT usage_date,
           CAST(CAST((CAST(storage_bytes AS HUGEINT) * 2000 + 1099511627776) // 2199023255552 AS DECIMAL(38,0)) * 0.001 AS DECIMAL(38,3)) AS db_storage_tb,
           CAST(CAST((CAST(failsafe_bytes AS HUGEINT) * 2000 + 1099511627776) // 2199023255552 AS DECIMAL(38,0)) * 0.001 AS DECIMAL(38,3)) AS failsafe_storage_tb,
           CAST(CAST((CAST(stage_bytes AS HUGEINT) * 2000 + 1099511627776) // 2199023255552 AS DECIMAL(38,0)) * 0.001 AS DECIMAL(38,3)) AS stage_storage_tb
    FROM storage_usage
),
sized AS (
    SELECT *, CAST(db_storage_tb + failsafe_storage_tb + stage_storage_tb AS DECIMAL(38,3)) AS total_storage_tb FROM daily
),
storage AS (
    SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month,
           CAST(avg(total_storage_tb) AS DOUBLE) AS avg_storage,
           CAST(avg(total_storage_tb) AS DOUBLE) * 23 AS avg_storage_cost
    FROM sized
    WHERE CAST(date_trunc('month', usage_date) AS DATE) >= DATE '2023-01-01'
    GROUP BY 1
),
joined AS (
    SELECT c.month, CAST(c.total_compute_costs AS DOUBLE) AS compute_costs, s.avg_storage_cost AS avg_storage_costs,
           CAST(c.total_compute_costs AS DOUBLE) + s.avg_storage_cost AS total_monthly_cost
    FROM compute c JOIN storage s ON c.month = s.month
)
SELECT month, compute_costs, avg_storage_costs, total_monthly_cost,
       sum(total_monthly_cost) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       400 - sum(total_monthly_cost) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS amount_remaining
FROM joined ORDER BY month
