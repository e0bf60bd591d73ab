-- Warehouse metering plus service credits summed per service and interval.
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
)
SELECT * FROM metering
