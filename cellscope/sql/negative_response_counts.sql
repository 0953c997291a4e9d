-- per agency: negative, unreadable and open requests among current rows
WITH cur AS (SELECT DISTINCT ON (request_id) * FROM service_requests ORDER BY request_id, loaded_at DESC, created_date DESC NULLS LAST, closed_date DESC NULLS LAST, agency DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, location_type DESC NULLS LAST, incident_zip DESC NULLS LAST, incident_address DESC NULLS LAST, street_name DESC NULLS LAST, city DESC NULLS LAST, borough DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, location DESC NULLS LAST, status DESC NULLS LAST),
t AS (SELECT agency,
             CASE WHEN regexp_full_match(regexp_replace(created_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(created_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END AS created,
             CASE WHEN regexp_full_match(regexp_replace(closed_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(closed_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END AS closed,
             (closed_date IS NULL OR regexp_full_match(closed_date, '[ \t\r\n]*')) AS is_open
      FROM cur)
SELECT agency, count(*)::BIGINT AS n_requests,
       sum(CASE WHEN date_diff('second', created, closed) < 0 THEN 1 ELSE 0 END)::BIGINT AS n_negative,
       sum(CASE WHEN created IS NULL OR (NOT is_open AND closed IS NULL) THEN 1 ELSE 0 END)::BIGINT AS n_unreadable,
       sum(CASE WHEN is_open THEN 1 ELSE 0 END)::BIGINT AS n_open
FROM t GROUP BY agency
