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
big AS (SELECT component FROM sizes ORDER BY size DESC, component LIMIT 1),
sv AS (SELECT id FROM cc WHERE comp IN (SELECT component FROM big)),
sub AS (SELECT * FROM se WHERE src IN (SELECT id FROM sv) AND dst IN (SELECT id FROM sv)),
mp(it, id, val) USING KEY (id) AS (
    SELECT 0, id, 0.0::DOUBLE FROM sv
    UNION
    (SELECT any_value(r.it) + 1, x.id, coalesce(avg(1 + r2.val), 0.0)::DOUBLE
     FROM recurring.mp r JOIN sv x ON x.id = r.id
     LEFT JOIN sub s ON s.dst = x.id LEFT JOIN recurring.mp r2 ON r2.id = s.src
     WHERE r.it < 10 GROUP BY x.id))
SELECT id, val AS avg_path FROM mp
