-- requests of one complaint type in the first upper-case borough
WITH b AS (SELECT min(borough) AS borough FROM service_requests WHERE regexp_full_match(borough, '[A-Z ]+'))
SELECT b.borough, 'NOISE - HOUSEHOLD' AS complaint_type,
       (SELECT count(*) FROM service_requests s WHERE s.borough = b.borough AND s.complaint_type = 'NOISE - HOUSEHOLD')::BIGINT AS n
FROM b
