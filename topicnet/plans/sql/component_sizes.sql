g AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
cc(id, comp) USING KEY (id) AS (
    SELECT id, id FROM v
    UNION
    (SELECT g.b AS id, min(cc.comp) AS comp
     FROM cc JOIN g ON cc.id = g.a
     JOIN recurring.cc AS cur ON cur.id = g.b
     GROUP BY g.b, cur.comp
     HAVING min(cc.comp) < cur.comp)),
sizes AS (SELECT comp AS component, count(*)::BIGINT AS size FROM cc GROUP BY comp)
SELECT component::INT AS component, size FROM sizes
