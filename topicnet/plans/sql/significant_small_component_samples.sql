g AS (SELECT src AS a, dst AS b FROM se WHERE src <> dst UNION SELECT dst, src FROM se WHERE src <> dst),
cc(id, comp) USING KEY (id) AS (
    SELECT id, id FROM v
    UNION
    (SELECT g.b AS id, min(cc.comp) AS comp
     FROM cc JOIN g ON cc.id = g.a
     JOIN recurring.cc AS cur ON cur.id = g.b
     GROUP BY g.b, cur.comp
     HAVING min(cc.comp) < cur.comp)),
sizes AS (SELECT comp AS component, count(*)::BIGINT AS size FROM cc GROUP BY comp),
picked AS (SELECT component, size FROM sizes WHERE size < (SELECT max(size) FROM sizes) / 100.0
           ORDER BY size DESC, component LIMIT 3),
members AS (SELECT p.component, p.size, cc.id, row_number() OVER (PARTITION BY p.component ORDER BY cc.id) AS n
            FROM picked p JOIN cc ON cc.comp = p.component)
SELECT m.component::INT AS component, m.size, m.id, v.topic FROM members m JOIN v USING (id) WHERE m.n <= 10
