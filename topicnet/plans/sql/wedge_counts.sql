m AS (SELECT id, count(*) AS m FROM (SELECT u AS id FROM und UNION ALL SELECT w FROM und) GROUP BY id)
SELECT m.id, (m.m * (m.m - 1) // 2)::BIGINT AS wedges, t.triangles AS closed,
  (m.m * (m.m - 1) // 2 - t.triangles)::BIGINT AS open_wedges FROM m JOIN tcnt t USING (id) WHERE m.m >= 2
