SELECT LeadSource, count(*) AS Deals, CAST(sum(CAST(Amount AS DECIMAL(28,6))) AS DOUBLE) AS Revenue
FROM credited
WHERE LeadSource IS NULL OR coalesce(Alias, LeadSource) NOT IN (SELECT CampaignName FROM ads)
GROUP BY LeadSource
