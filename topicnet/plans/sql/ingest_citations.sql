SELECT DISTINCT * FROM citations WHERE pmid > 0 AND date_revised IS NOT NULL AND loaded_at IS NOT NULL
