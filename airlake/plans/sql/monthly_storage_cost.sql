-- Mean daily TiB per month from 2023-01-01 and its cost at 23 per TiB.
WITH daily AS (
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
)
SELECT * FROM storage
