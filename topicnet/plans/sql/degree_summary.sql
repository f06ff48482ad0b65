SELECT 'degree' AS measure, count(*)::BIGINT AS n, avg(degree)::DOUBLE AS mean,
  CASE WHEN count(*) >= 2 THEN stddev_samp(degree) END::DOUBLE AS stddev, min(degree)::BIGINT AS min, max(degree)::BIGINT AS max FROM ddist
UNION ALL
SELECT 'cnt', count(*)::BIGINT, avg(cnt)::DOUBLE, CASE WHEN count(*) >= 2 THEN stddev_samp(cnt) END::DOUBLE,
  min(cnt)::BIGINT, max(cnt)::BIGINT FROM ddist
