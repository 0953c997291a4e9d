-- hours from opening to closing of every export row (24-hour pattern only)
SELECT request_id, loaded_at, date_diff('second', created, closed) / 3600.0 AS hours
FROM (SELECT request_id, loaded_at,
             CASE WHEN regexp_full_match(regexp_replace(created_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(created_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END AS created,
             CASE WHEN regexp_full_match(regexp_replace(closed_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(closed_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END AS closed
      FROM service_requests)
