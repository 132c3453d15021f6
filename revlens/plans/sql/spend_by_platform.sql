, plat AS (
    SELECT SourcePlatform,
           CAST(sum(CAST(Spend AS DECIMAL(28,6))) AS DOUBLE) AS TotalSpend,
           CAST(sum(Impressions) AS BIGINT) AS TotalImpressions,
           CAST(sum(Clicks) AS BIGINT) AS TotalClicks,
           count(DISTINCT CampaignName) AS Campaigns
    FROM ads GROUP BY SourcePlatform
)
SELECT SourcePlatform, TotalSpend, TotalImpressions, TotalClicks,
       CASE WHEN TotalClicks <> 0 THEN round_even(TotalSpend / TotalClicks * 100, 0) / 100
            WHEN TotalSpend = 0 THEN 0.0::DOUBLE
            WHEN TotalSpend > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS AvgCPC,
       Campaigns
FROM plat
