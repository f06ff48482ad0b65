SELECT id, topic FROM v WHERE id NOT IN (SELECT id FROM deg)
