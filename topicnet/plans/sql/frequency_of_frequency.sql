SELECT cnt AS dist, count(*)::BIGINT AS cnt FROM freq GROUP BY cnt
