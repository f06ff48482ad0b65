h AS (SELECT pmid, unnest(mesh_headings) AS h, generate_subscripts(mesh_headings, 1)::INT AS position FROM cur)
SELECT pmid, position, h.descriptor_name AS descriptor_name, h.descriptor_major AS descriptor_major FROM h
WHERE coalesce(h.descriptor_major <> 'Y', true)
  AND len(list_filter(coalesce(h.qualifiers, []), lambda q: q.qualifier_major = 'Y')) > 0
