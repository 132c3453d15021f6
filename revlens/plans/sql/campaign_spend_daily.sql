SELECT CampaignName, Date,
       CAST(sum(CAST(Spend AS DECIMAL(28,6))) AS DOUBLE) AS Spend,
       CAST(sum(Impressions) AS BIGINT) AS Impressions,
       CAST(sum(Clicks) AS BIGINT) AS Clicks
FROM ads WHERE Date IS NOT NULL GROUP BY 1, 2
