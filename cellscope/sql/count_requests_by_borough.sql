-- requests of one complaint type per borough as written
SELECT borough, count(*)::BIGINT AS n FROM service_requests
WHERE complaint_type = 'NOISE - HOUSEHOLD' GROUP BY borough
