SELECT s.src, s.dst, a.topic AS topic_a, b.topic AS topic_b, s.cnt, s.chi_sq FROM sc s
JOIN v a ON a.id = s.src JOIN v b ON b.id = s.dst WHERE s.chi_sq IS NULL OR s.chi_sq <= 19.5
