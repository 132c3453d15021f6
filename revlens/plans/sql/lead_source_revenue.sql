SELECT LeadSource, count(*) AS Deals,
       CAST(sum(CAST(Amount AS DECIMAL(28,6))) AS DOUBLE) AS Revenue,
       coalesce(any_value(Alias), CASE WHEN LeadSource IN (SELECT CampaignName FROM ads) THEN LeadSource END) AS CampaignName
FROM credited WHERE LeadSource IS NOT NULL
GROUP BY LeadSource
