SELECT (SELECT count(*) FROM v)::BIGINT AS vertices, (SELECT count(*) FROM e)::BIGINT AS edges,
  (SELECT count(*) FROM se)::BIGINT AS significant_edges,
  ((SELECT count(*) FROM e) - (SELECT count(*) FROM se))::BIGINT AS removed_edges,
  (SELECT count(*) FROM deg)::BIGINT AS connected_vertices, (SELECT count(*) FROM sdeg)::BIGINT AS significant_connected_vertices
