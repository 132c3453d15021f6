SELECT CAST(row_number() OVER (ORDER BY LeadScore DESC, ContactEmail ASC) AS INTEGER) AS Rank,
       ContactEmail, LeadScore
FROM lead_scores
ORDER BY LeadScore DESC, ContactEmail ASC
LIMIT 20
