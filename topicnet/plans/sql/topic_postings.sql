SELECT topic, list(pmid ORDER BY pmid) AS pmids FROM occ GROUP BY topic
