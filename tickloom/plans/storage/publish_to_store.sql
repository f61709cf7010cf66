-- uses: snapshot_paths
WITH uploads AS (
    SELECT file_path[6:] AS object_key, content FROM snapshot_paths
    WHERE file_path LIKE 'disk/%' AND run_ts IS NOT NULL
), bucket AS (
    SELECT file_path[8:] AS object_key, content FROM snapshot_files WHERE file_path LIKE 'bucket/%'
)
SELECT object_key,
       CASE WHEN uploads.content IS NULL THEN 'kept' WHEN bucket.content IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       strlen(coalesce(uploads.content, bucket.content)) AS n_bytes,
       sha256(coalesce(uploads.content, bucket.content)) AS sha256
FROM uploads FULL JOIN bucket USING (object_key)
