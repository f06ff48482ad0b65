SELECT id, topic, cnt FROM v WHERE id IN (SELECT id FROM deg)
