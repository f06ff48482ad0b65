SELECT (SELECT avg(coefficient) FROM clu)::DOUBLE AS average, (SELECT count(*) FROM clu)::BIGINT AS vertices,
  count(*)::BIGINT AS distinct_values, min(coefficient)::DOUBLE AS min_value, max(coefficient)::DOUBLE AS max_value,
  avg(cnt)::DOUBLE AS mean_cnt FROM (SELECT coefficient, count(*) AS cnt FROM clu GROUP BY coefficient)
