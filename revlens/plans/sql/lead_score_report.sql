SELECT * FROM lead_scores
