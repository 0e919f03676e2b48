-- Newest landing version per (source_name, job_id), ties by greatest content_hash.
SELECT source_name, job_id, title, employer, location, posted_at, expires_at, date_modified,
       raw, content_hash, ingested_at
FROM raw_jobs
QUALIFY row_number() OVER (PARTITION BY source_name, job_id
                           ORDER BY ingested_at DESC, content_hash DESC) = 1
