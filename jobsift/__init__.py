"""jobsift: job-board postings from captured pages to landing, staging,
skills, a reporting star schema, quality reports and a title model, as
Spark DataFrame jobs."""
