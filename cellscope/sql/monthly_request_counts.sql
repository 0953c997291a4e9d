-- requests opened per month and cleaned complaint type, current rows
WITH cur AS (SELECT DISTINCT ON (request_id) * FROM service_requests ORDER BY request_id, loaded_at DESC, created_date DESC NULLS LAST, closed_date DESC NULLS LAST, agency DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, location_type DESC NULLS LAST, incident_zip DESC NULLS LAST, incident_address DESC NULLS LAST, street_name DESC NULLS LAST, city DESC NULLS LAST, borough DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, location DESC NULLS LAST, status DESC NULLS LAST),
t AS (SELECT CASE WHEN regexp_full_match(regexp_replace(created_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(created_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END AS created, upper(regexp_replace(complaint_type, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS complaint_type FROM cur)
SELECT strftime(created, '%Y-%m') AS month, complaint_type, count(*)::BIGINT AS n
FROM t WHERE created IS NOT NULL GROUP BY ALL
