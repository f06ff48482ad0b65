SELECT pmid, topic FROM occ
