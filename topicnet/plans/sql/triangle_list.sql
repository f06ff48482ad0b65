SELECT t.a, t.b, t.c, x.topic AS topic_a, y.topic AS topic_b, z.topic AS topic_c FROM tri t
JOIN v x ON x.id = t.a JOIN v y ON y.id = t.b JOIN v z ON z.id = t.c
