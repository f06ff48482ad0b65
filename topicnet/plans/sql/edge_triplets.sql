SELECT e.src, e.dst, e.cnt, a.topic AS src_topic, a.cnt AS src_cnt, b.topic AS dst_topic, b.cnt AS dst_cnt
FROM e JOIN v a ON a.id = e.src JOIN v b ON b.id = e.dst
