WITH RECURSIVE lines AS (SELECT l_orderkey AS pmid, lpad(CAST(l_partkey AS VARCHAR), 6, '0') AS topic FROM lineitem),
art AS (SELECT pmid, list(topic) AS topics FROM lines WHERE topic IS NOT NULL GROUP BY pmid),
occ AS (SELECT pmid, unnest(topics) AS topic FROM art),
pos AS (SELECT pmid, unnest(topics) AS topic, generate_subscripts(topics, 1) AS i FROM art),
freq AS (SELECT topic, count(*)::BIGINT AS cnt FROM occ GROUP BY topic),
v AS (SELECT (row_number() OVER (ORDER BY topic) - 1)::INT AS id, topic, cnt FROM freq),
pairs AS (
  SELECT least(x.topic, y.topic) AS topic_a, greatest(x.topic, y.topic) AS topic_b, count(*)::BIGINT AS cnt
  FROM pos x JOIN pos y ON x.pmid = y.pmid AND x.i < y.i GROUP BY ALL),
e AS (
  SELECT va.id AS src, vb.id AS dst, p.cnt FROM pairs p
  JOIN v va ON va.topic = p.topic_a JOIN v vb ON vb.topic = p.topic_b),
total AS (SELECT count(DISTINCT l_orderkey)::DOUBLE AS t FROM lineitem),
sc AS (
  SELECT src, dst, cnt,
    CASE WHEN ya * (t - ya) * yb * (t - yb) = 0 THEN NULL
         ELSE t * pow(abs(yy * (t - yy - (ya - yy) - (yb - yy)) - (ya - yy) * (yb - yy)) - t / 2, 2)
              / (ya * (t - ya) * yb * (t - yb)) END AS chi_sq
  FROM (SELECT e.src, e.dst, e.cnt, e.cnt::DOUBLE AS yy, a.cnt::DOUBLE AS ya, b.cnt::DOUBLE AS yb, total.t
        FROM e JOIN v a ON a.id = e.src JOIN v b ON b.id = e.dst, total)),
se AS (SELECT * FROM sc WHERE chi_sq > 19.5),
und AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS w FROM se WHERE src <> dst),
tri AS (
  SELECT x.u AS a, x.w AS b, y.w AS c FROM und x JOIN und y ON x.u = y.u AND x.w < y.w
  JOIN und z ON z.u = x.w AND z.w = y.w),
g AS (SELECT src AS a, dst AS b FROM se WHERE src <> dst UNION SELECT dst, src FROM se WHERE src <> dst),
cc(id, comp) USING KEY (id) AS (
    SELECT id, id FROM v
    UNION
    (SELECT g.b AS id, min(cc.comp) AS comp
     FROM cc JOIN g ON cc.id = g.a
     JOIN recurring.cc AS cur ON cur.id = g.b
     GROUP BY g.b, cur.comp
     HAVING min(cc.comp) < cur.comp))
SELECT id, comp::INT AS component FROM cc
