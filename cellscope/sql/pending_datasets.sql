-- listed datasets (trimmed, non-empty) without a report
WITH listed AS (SELECT DISTINCT regexp_replace(dataset_id, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS dataset_id FROM dataset_list),
done AS (SELECT regexp_replace(dataset_id, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS dataset_id FROM report_log)
SELECT dataset_id FROM listed WHERE dataset_id <> '' AND dataset_id NOT IN (SELECT dataset_id FROM done)
