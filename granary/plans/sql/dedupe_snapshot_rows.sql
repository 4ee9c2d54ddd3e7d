SELECT DISTINCT * REPLACE (CAST(file_time AS TIMESTAMP) AS file_time) FROM grant_applications
