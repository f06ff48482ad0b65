SELECT (SELECT count(DISTINCT topic) FROM occ)::BIGINT AS topics, (SELECT count(*) FROM cur)::BIGINT AS records
