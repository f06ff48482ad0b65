g1 AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
g2 AS (SELECT src AS a, dst AS b FROM se WHERE src <> dst UNION SELECT dst, src FROM se WHERE src <> dst),
c1(id, comp) USING KEY (id) AS (
    SELECT id, id FROM v
    UNION
    (SELECT g.b AS id, min(c1.comp) AS comp FROM c1 JOIN g1 g ON c1.id = g.a
     JOIN recurring.c1 AS cur ON cur.id = g.b GROUP BY g.b, cur.comp HAVING min(c1.comp) < cur.comp)),
c2(id, comp) USING KEY (id) AS (
    SELECT id, id FROM v
    UNION
    (SELECT g.b AS id, min(c2.comp) AS comp FROM c2 JOIN g2 g ON c2.id = g.a
     JOIN recurring.c2 AS cur ON cur.id = g.b GROUP BY g.b, cur.comp HAVING min(c2.comp) < cur.comp)),
s1 AS (SELECT comp, count(*) AS size FROM c1 GROUP BY comp),
s2 AS (SELECT comp, count(*) AS size FROM c2 GROUP BY comp)
SELECT 'count' AS graph, count(*)::BIGINT AS components, max(size)::BIGINT AS largest,
  count(*) FILTER (WHERE size = 1)::BIGINT AS singletons, sum(size)::BIGINT AS vertices FROM s1
UNION ALL
SELECT 'significant', count(*)::BIGINT, max(size)::BIGINT, count(*) FILTER (WHERE size = 1)::BIGINT, sum(size)::BIGINT FROM s2
