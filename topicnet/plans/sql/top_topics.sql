SELECT (row_number() OVER (ORDER BY cnt DESC, topic))::INT AS rank, topic, cnt FROM freq ORDER BY rank LIMIT 20
