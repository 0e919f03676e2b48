-- Every landing row under the declared eleven-column schema.
SELECT source_name, job_id, title, employer, location, posted_at, expires_at, date_modified,
       raw, content_hash, ingested_at
FROM raw_jobs
