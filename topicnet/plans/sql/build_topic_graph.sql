SELECT id, topic, cnt FROM v
