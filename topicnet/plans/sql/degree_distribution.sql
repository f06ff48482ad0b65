SELECT degree, cnt FROM ddist
