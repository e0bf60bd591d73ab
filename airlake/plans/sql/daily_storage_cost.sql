-- Daily TiB per storage kind (each rounded to 3 places before adding) and spend at 23 per TiB.
WITH daily AS (
    SELECT usage_date,
           CAST(CAST((CAST(storage_bytes AS HUGEINT) * 2000 + 1099511627776) // 2199023255552 AS DECIMAL(38,0)) * 0.001 AS DECIMAL(38,3)) AS db_storage_tb,
           CAST(CAST((CAST(failsafe_bytes AS HUGEINT) * 2000 + 1099511627776) // 2199023255552 AS DECIMAL(38,0)) * 0.001 AS DECIMAL(38,3)) AS failsafe_storage_tb,
           CAST(CAST((CAST(stage_bytes AS HUGEINT) * 2000 + 1099511627776) // 2199023255552 AS DECIMAL(38,0)) * 0.001 AS DECIMAL(38,3)) AS stage_storage_tb
    FROM storage_usage
),
sized AS (
    SELECT *, CAST(db_storage_tb + failsafe_storage_tb + stage_storage_tb AS DECIMAL(38,3)) AS total_storage_tb FROM daily
)
SELECT usage_date, db_storage_tb, failsafe_storage_tb, stage_storage_tb, total_storage_tb,
       CAST(round(23 * db_storage_tb, 2) AS DECIMAL(38,2)) AS db_storage_spend,
       CAST(round(23 * failsafe_storage_tb, 2) AS DECIMAL(38,2)) AS failsafe_storage_spend,
       CAST(round(23 * stage_storage_tb, 2) AS DECIMAL(38,2)) AS stage_storage_spend,
       CAST(round(23 * total_storage_tb, 2) AS DECIMAL(38,2)) AS storage_spend
FROM sized
