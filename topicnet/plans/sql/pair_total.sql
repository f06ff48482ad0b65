SELECT (SELECT count(*) FROM v)::BIGINT AS topics,
  ((SELECT count(*) FROM v) * ((SELECT count(*) FROM v) - 1) // 2)::BIGINT AS possible_pairs,
  (SELECT count(*) FROM e)::BIGINT AS pairs, (SELECT count(*) FROM e WHERE src = dst)::BIGINT AS loops,
  (SELECT coalesce(sum(cnt), 0) FROM e)::BIGINT AS occurrences
