SELECT LeadScore, count(*) AS Leads FROM lead_scores GROUP BY LeadScore
