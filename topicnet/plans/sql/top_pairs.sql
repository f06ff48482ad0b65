SELECT (row_number() OVER (ORDER BY cnt DESC, topic_a, topic_b))::INT AS rank, topic_a, topic_b, cnt FROM pairs ORDER BY rank LIMIT 20
