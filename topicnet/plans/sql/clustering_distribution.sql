SELECT coefficient::DOUBLE AS coefficient, count(*)::BIGINT AS cnt FROM clu GROUP BY coefficient
