-- One typed row per successful detail fetch whose body is a JSON object.
SELECT run_id,
       trim(job_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)) AS job_id,
       trim(body->>'jobDescription', chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)) AS description,
       body->>'contractType' AS contract_type,
       TRY_CAST(body->>'fullTime' AS BOOLEAN) AS full_time,
       TRY_CAST(body->>'partTime' AS BOOLEAN) AS part_time,
       body->>'salaryType' AS salary_type,
       fetched_at
FROM job_details
WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
