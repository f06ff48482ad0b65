SELECT src, dst, cnt FROM e
