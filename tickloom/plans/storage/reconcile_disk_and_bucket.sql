-- uses: file_ticks
WITH disk AS (
    SELECT file_path[6:] AS object_key, content FROM snapshot_paths
    WHERE file_path LIKE 'disk/%' AND run_ts IS NOT NULL
), bucket AS (
    SELECT file_path[8:] AS object_key, content FROM snapshot_paths
    WHERE file_path LIKE 'bucket/%' AND run_ts IS NOT NULL
), disk_ticks AS (
    SELECT file_path[6:] AS object_key, p, v, cp, rcp, a, ba, sa, hl, pcp, t
    FROM file_ticks WHERE file_path LIKE 'disk/%' AND fault IS NULL
), bucket_ticks AS (
    SELECT file_path[8:] AS object_key, p, v, cp, rcp, a, ba, sa, hl, pcp, t
    FROM file_ticks WHERE file_path LIKE 'bucket/%' AND fault IS NULL
), only_disk AS (
    SELECT object_key, count(*) AS n
    FROM (FROM disk_ticks EXCEPT ALL FROM bucket_ticks) GROUP BY ALL
), only_bucket AS (
    SELECT object_key, count(*) AS n
    FROM (FROM bucket_ticks EXCEPT ALL FROM disk_ticks) GROUP BY ALL
)
SELECT object_key,
       CASE WHEN bucket.content IS NULL THEN 'disk_only'
            WHEN disk.content IS NULL THEN 'bucket_only'
            WHEN disk.content = bucket.content THEN 'equal' ELSE 'differs' END AS verdict,
       coalesce(only_disk.n, 0) AS ticks_only_disk, coalesce(only_bucket.n, 0) AS ticks_only_bucket
FROM disk FULL JOIN bucket USING (object_key)
LEFT JOIN only_disk USING (object_key) LEFT JOIN only_bucket USING (object_key)
