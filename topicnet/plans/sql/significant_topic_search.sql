g AS (SELECT src AS a, dst AS b FROM se WHERE src <> dst UNION SELECT dst, src FROM se WHERE src <> dst),
cc(id, comp) USING KEY (id) AS (
    SELECT id, id FROM v
    UNION
    (SELECT g.b AS id, min(cc.comp) AS comp
     FROM cc JOIN g ON cc.id = g.a
     JOIN recurring.cc AS cur ON cur.id = g.b
     GROUP BY g.b, cur.comp
     HAVING min(cc.comp) < cur.comp)),
pat(pattern) AS (VALUES ('Conotoxins'), ('Sodium Channel'), ('Antagonists'))
SELECT p.pattern, v.id, v.topic, cc.comp::INT AS component FROM pat p JOIN v ON contains(v.topic, p.pattern)
JOIN cc USING (id)
