SELECT count(*)::BIGINT AS vertices, count(DISTINCT id)::BIGINT AS distinct_ids,
  count(DISTINCT topic)::BIGINT AS distinct_topics, min(id)::INT AS min_id, max(id)::INT AS max_id FROM v
