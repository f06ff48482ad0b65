listed AS (
  SELECT DISTINCT pmid, journal_id, unnest(list_transform(
    list_filter(mesh_headings, lambda h: h.descriptor_major = 'Y' AND h.descriptor_name IS NOT NULL),
    lambda h: h.descriptor_name)) AS topic
  FROM cur),
per AS (SELECT journal_id, topic, count(*)::BIGINT AS cnt FROM listed GROUP BY ALL),
jart AS (SELECT journal_id, count(*)::BIGINT AS articles FROM cur GROUP BY journal_id),
tart AS (SELECT topic, count(*)::BIGINT AS topic_articles FROM listed GROUP BY topic)
SELECT p.journal_id, j.title, p.topic, p.cnt, a.articles,
  p.cnt::DOUBLE / a.articles AS share,
  (p.cnt::DOUBLE / a.articles) / (ta.topic_articles::DOUBLE / total.t) AS lift
FROM per p
JOIN jart a ON a.journal_id IS NOT DISTINCT FROM p.journal_id
JOIN tart ta ON ta.topic = p.topic
LEFT JOIN journals j ON j.journal_id = p.journal_id
CROSS JOIN total
