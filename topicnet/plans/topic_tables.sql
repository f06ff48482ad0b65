-- Common table expressions that most statements in sql/ start from: current articles (cur), their topics (art, occ),
-- vertices (v), edges (e), scores (sc), significant edges (se), degrees, triangles (tri) and clustering (clu).
dedup AS (SELECT DISTINCT * FROM citations WHERE date_revised IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY date_revised DESC, loaded_at DESC,
    file_name DESC NULLS LAST, status DESC NULLS LAST, journal_id DESC NULLS LAST, pub_year DESC NULLS LAST,
    language DESC NULLS LAST, title DESC NULLS LAST,
    -- Inside a list this engine puts null above all values; the flags put it below them.
    list_transform(mesh_headings, lambda h: {
      'a': h.descriptor_ui IS NOT NULL, 'b': coalesce(h.descriptor_ui, ''),
      'c': h.descriptor_name IS NOT NULL, 'd': coalesce(h.descriptor_name, ''),
      'e': h.descriptor_major IS NOT NULL, 'f': coalesce(h.descriptor_major, ''),
      'g': h.qualifiers IS NOT NULL, 'h': list_transform(coalesce(h.qualifiers, []), lambda q: {
        'a': q.qualifier_ui IS NOT NULL, 'b': coalesce(q.qualifier_ui, ''),
        'c': q.qualifier_name IS NOT NULL, 'd': coalesce(q.qualifier_name, ''),
        'e': q.qualifier_major IS NOT NULL, 'f': coalesce(q.qualifier_major, '')})}) DESC NULLS LAST) AS rn
  FROM dedup),
kept AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
cur AS (
  SELECT * FROM kept k
  WHERE NOT EXISTS (SELECT 1 FROM deleted_citations x WHERE x.pmid = k.pmid AND x.deleted_at > k.loaded_at)),
art_all AS (
  SELECT pmid, list_transform(
    list_filter(mesh_headings, lambda h: h.descriptor_major = 'Y' AND h.descriptor_name IS NOT NULL),
    lambda h: h.descriptor_name) AS topics
  FROM cur),
art AS (SELECT pmid, topics FROM art_all WHERE len(topics) > 0),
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
total AS (SELECT count(*)::DOUBLE AS t FROM cur),
sc AS (
  SELECT src, dst, cnt,
    CASE WHEN ya * (t - ya) * yb * (t - yb) = 0 THEN NULL
         ELSE t * pow(abs(yy * (t - yy - (ya - yy) - (yb - yy)) - (ya - yy) * (yb - yy)) - t / 2, 2)
              / (ya * (t - ya) * yb * (t - yb)) END AS chi_sq
  FROM (SELECT e.src, e.dst, e.cnt, e.cnt::DOUBLE AS yy, a.cnt::DOUBLE AS ya, b.cnt::DOUBLE AS yb, total.t
        FROM e JOIN v a ON a.id = e.src JOIN v b ON b.id = e.dst, total)),
se AS (SELECT * FROM sc WHERE chi_sq > 19.5),
deg AS (SELECT id, count(*)::BIGINT AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id),
sdeg AS (SELECT id, count(*)::BIGINT AS degree FROM (SELECT src AS id FROM se UNION ALL SELECT dst FROM se) GROUP BY id),
ddist AS (SELECT degree, count(*)::BIGINT AS cnt FROM deg GROUP BY degree),
sddist AS (SELECT degree, count(*)::BIGINT AS cnt FROM sdeg GROUP BY degree),
und AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS w FROM se WHERE src <> dst),
tri AS (
  SELECT x.u AS a, x.w AS b, y.w AS c FROM und x JOIN und y ON x.u = y.u AND x.w < y.w
  JOIN und z ON z.u = x.w AND z.w = y.w),
tcnt AS (
  SELECT v.id, coalesce(t.n, 0)::BIGINT AS triangles FROM v LEFT JOIN
  (SELECT id, count(*) AS n FROM (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri)
   GROUP BY id) t ON t.id = v.id),
clu AS (
  SELECT d.id, d.degree, t.triangles,
    ((4000 * t.triangles + d.degree * (d.degree - 1)) // (2 * d.degree * (d.degree - 1))) / 1000.0 AS coefficient
  FROM sdeg d JOIN tcnt t ON t.id = d.id WHERE d.degree >= 2)
