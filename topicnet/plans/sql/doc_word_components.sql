WITH RECURSIVE art AS (
  SELECT doc_id AS pmid, list_sort(list_distinct(regexp_extract_all(lower(substring(text, 1, 200)), '[a-z]{9,}'))) AS topics
  FROM documents),
art2 AS (SELECT * FROM art WHERE len(topics) > 0),
pos AS (SELECT pmid, unnest(topics) AS topic, generate_subscripts(topics, 1) AS i FROM art2),
freq AS (SELECT topic, count(*)::BIGINT AS cnt FROM pos GROUP BY topic),
v AS (SELECT (row_number() OVER (ORDER BY topic) - 1)::INT AS id, topic, cnt FROM freq),
pairs AS (
  SELECT least(x.topic, y.topic) AS topic_a, greatest(x.topic, y.topic) AS topic_b, count(*)::BIGINT AS cnt
  FROM pos x JOIN pos y ON x.pmid = y.pmid AND x.i < y.i GROUP BY ALL),
e AS (
  SELECT va.id AS src, vb.id AS dst, p.cnt FROM pairs p
  JOIN v va ON va.topic = p.topic_a JOIN v vb ON vb.topic = p.topic_b),
g AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
cc(id, comp) USING KEY (id) AS (
    SELECT id, id FROM v
    UNION
    (SELECT g.b AS id, min(cc.comp) AS comp
     FROM cc JOIN g ON cc.id = g.a
     JOIN recurring.cc AS cur ON cur.id = g.b
     GROUP BY g.b, cur.comp
     HAVING min(cc.comp) < cur.comp))
SELECT cc.id, v.topic, cc.comp::INT AS component FROM cc JOIN v USING (id)
