SELECT topic, count(*)::BIGINT AS occurrences, count(DISTINCT pmid)::BIGINT AS records FROM occ
WHERE topic NOT IN (SELECT descriptor_name FROM descriptors WHERE descriptor_name IS NOT NULL) GROUP BY topic
