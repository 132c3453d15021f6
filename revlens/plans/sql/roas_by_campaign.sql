, revenue AS (
    SELECT coalesce(Alias, LeadSource) AS CampaignName, sum(CAST(Amount AS DECIMAL(28,6))) AS rev
    FROM credited
    WHERE Alias IS NOT NULL OR LeadSource IN (SELECT CampaignName FROM ads)
    GROUP BY 1
)
SELECT s.CampaignName,
       round_even(CAST(coalesce(r.rev, 0) AS DOUBLE) / s.TotalSpend * 100, 0) / 100 AS ROAS
FROM spend s LEFT JOIN revenue r ON s.CampaignName = r.CampaignName
WHERE s.TotalSpend > 0
