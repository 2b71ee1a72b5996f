"""DuckDB statements stating what the upload jobs return where SQL can say it."""

LATEST_UPLOAD_PER_PATH_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, upload_id DESC) AS rn
           FROM upload_files)
SELECT path, upload_id, uploaded_at, (SELECT count(*) FROM upload_files u WHERE u.path = r.path) AS versions,
  coalesce((SELECT list(u.upload_id ORDER BY u.upload_id) FROM upload_files u
            WHERE u.path = r.path AND u.upload_id <> r.upload_id), []) AS replaced_ids
FROM r WHERE rn = 1
"""
