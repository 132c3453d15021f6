SELECT coalesce(Alias, LeadSource) AS CampaignName,
       CAST(sum(CAST(Amount AS DECIMAL(28,6))) AS DOUBLE) AS TotalRevenue,
       count(OpportunityID) AS TotalDeals
FROM credited
WHERE Alias IS NOT NULL OR LeadSource IN (SELECT CampaignName FROM ads)
GROUP BY 1
