-- response-time summary per cleaned complaint type and borough, current rows
WITH cur AS (SELECT DISTINCT ON (request_id) * FROM service_requests ORDER BY request_id, loaded_at DESC, created_date DESC NULLS LAST, closed_date DESC NULLS LAST, agency DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, location_type DESC NULLS LAST, incident_zip DESC NULLS LAST, incident_address DESC NULLS LAST, street_name DESC NULLS LAST, city DESC NULLS LAST, borough DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, location DESC NULLS LAST, status DESC NULLS LAST),
t AS (SELECT upper(regexp_replace(complaint_type, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS complaint_type, upper(regexp_replace(borough, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS borough,
             date_diff('second', CASE WHEN regexp_full_match(regexp_replace(created_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(created_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END,
                       CASE WHEN regexp_full_match(regexp_replace(closed_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(closed_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END) / 3600.0 AS hours
      FROM cur)
SELECT complaint_type, borough, count(*)::BIGINT AS n_requests, count(hours)::BIGINT AS n_timed,
       avg(hours) AS mean_hours, sum(CASE WHEN hours < 0 THEN 1 ELSE 0 END)::BIGINT AS n_negative
FROM t GROUP BY ALL
