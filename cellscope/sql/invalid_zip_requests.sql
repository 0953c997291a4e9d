-- per cleaned borough: missing and malformed ZIP codes among current rows
WITH cur AS (SELECT DISTINCT ON (request_id) * FROM service_requests ORDER BY request_id, loaded_at DESC, created_date DESC NULLS LAST, closed_date DESC NULLS LAST, agency DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, location_type DESC NULLS LAST, incident_zip DESC NULLS LAST, incident_address DESC NULLS LAST, street_name DESC NULLS LAST, city DESC NULLS LAST, borough DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, location DESC NULLS LAST, status DESC NULLS LAST),
t AS (SELECT upper(regexp_replace(borough, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS borough, regexp_replace(incident_zip, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS z FROM cur)
SELECT borough, count(*)::BIGINT AS n_requests,
       sum(CASE WHEN z IS NULL OR z = '' THEN 1 ELSE 0 END)::BIGINT AS n_missing,
       sum(CASE WHEN z IS NOT NULL AND z <> '' AND NOT regexp_full_match(z, '[0-9]{5}(-[0-9]{4})?') THEN 1 ELSE 0 END)::BIGINT AS n_invalid
FROM t GROUP BY borough
