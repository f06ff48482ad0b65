SELECT (row_number() OVER (ORDER BY d.degree DESC, d.id))::INT AS rank, d.id, v.topic, d.degree
FROM sdeg d JOIN v USING (id) ORDER BY rank LIMIT 3
