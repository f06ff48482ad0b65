SELECT id, topic FROM v
