SELECT pmid, topics FROM art
