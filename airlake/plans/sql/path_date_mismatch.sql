-- Feed files whose modification date differs from the date their folders name.
WITH files AS (
    SELECT 'flat' AS feed, path, max(modified_at) AS modified_at,
           TRY_CAST(regexp_replace(path, '^flat-0001/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/.*$', '\1-\2-\3') AS DATE) AS path_date
    FROM flat_feed GROUP BY path
    UNION ALL
    SELECT 'snapshot', path, max(modified_at),
           TRY_CAST(regexp_replace(path, '^snap-0001/([0-9]{4})/([0-9]{2})/([0-9]{2})/.*$', '\1-\2-\3') AS DATE)
    FROM snapshot_feed GROUP BY path
)
SELECT feed, path, path_date, CAST(modified_at AS DATE) AS modified_date,
       CAST(CAST(modified_at AS DATE) - path_date AS INTEGER) AS days_late
FROM files WHERE path_date <> CAST(modified_at AS DATE)
