-- requests open at the end of each day, per borough
WITH cur AS (SELECT DISTINCT ON (request_id) * FROM service_requests ORDER BY request_id, loaded_at DESC, created_date DESC NULLS LAST, closed_date DESC NULLS LAST, agency DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST, location_type DESC NULLS LAST, incident_zip DESC NULLS LAST, incident_address DESC NULLS LAST, street_name DESC NULLS LAST, city DESC NULLS LAST, borough DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, location DESC NULLS LAST, status DESC NULLS LAST),
t AS (SELECT upper(regexp_replace(borough, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS borough,
             closed_date IS NULL OR regexp_full_match(closed_date, '[ \t\r\n]*') AS still_open,
             CASE WHEN regexp_full_match(regexp_replace(created_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(created_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%m/%d/%Y %H:%M:%S')::DATE END AS opened,
             CASE WHEN regexp_full_match(regexp_replace(closed_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(closed_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%m/%d/%Y %H:%M:%S')::DATE END AS closed
      FROM cur),
good AS (SELECT * FROM t WHERE opened IS NOT NULL AND (still_open OR closed IS NOT NULL)),
days AS (SELECT unnest(range(min(opened), max(opened) + 1, INTERVAL 1 DAY))::DATE AS day FROM good)
SELECT b.borough, d.day, count(g.opened)::BIGINT AS n_open
FROM (SELECT DISTINCT borough FROM good) b CROSS JOIN days d
LEFT JOIN good g ON g.borough IS NOT DISTINCT FROM b.borough AND g.opened <= d.day AND (g.still_open OR g.closed > d.day)
GROUP BY 1, 2
