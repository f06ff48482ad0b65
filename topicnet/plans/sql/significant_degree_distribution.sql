SELECT degree, cnt FROM sddist
