-- Landing payloads with a title and a description, typed from the primary field names.
SELECT source_name, job_id,
       raw->>'jobTitle' AS job_title,
       raw->>'employerName' AS employer_name,
       TRY_CAST(raw->>'employerId' AS BIGINT) AS employer_id,
       raw->>'locationName' AS location_name,
       TRY_CAST(raw->>'minimumSalary' AS DECIMAL(18,4)) AS salary_min,
       TRY_CAST(raw->>'maximumSalary' AS DECIMAL(18,4)) AS salary_max,
       raw->>'jobUrl' AS job_url,
       TRY_CAST(raw->>'applications' AS INTEGER) AS applications,
       raw->>'jobDescription' AS job_description,
       raw->>'contractType' AS contract_type,
       TRY_CAST(raw->>'fullTime' AS BOOLEAN) AS full_time,
       TRY_CAST(raw->>'partTime' AS BOOLEAN) AS part_time,
       raw->>'salaryType' AS salary_type,
       posted_at, expires_at, ingested_at
FROM raw_jobs
WHERE json_valid(raw)
  AND raw->>'jobTitle' IS NOT NULL
  AND raw->>'jobDescription' IS NOT NULL
