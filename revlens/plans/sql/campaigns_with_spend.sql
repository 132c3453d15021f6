, revenue AS (
    SELECT coalesce(Alias, LeadSource) AS CampaignName,
           sum(CAST(Amount AS DECIMAL(28,6))) AS rev, count(OpportunityID) AS deals
    FROM credited
    WHERE Alias IS NOT NULL OR LeadSource IN (SELECT CampaignName FROM ads)
    GROUP BY 1
),
roi AS (
    SELECT s.CampaignName, s.TotalSpend, s.TotalImpressions, s.TotalClicks,
           CASE WHEN s.TotalClicks <> 0 THEN round_even(s.TotalSpend / s.TotalClicks * 100, 0) / 100
                WHEN s.TotalSpend = 0 THEN 0.0::DOUBLE
                WHEN s.TotalSpend > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS AvgCPC,
           CAST(coalesce(r.rev, 0) AS DOUBLE) AS TotalRevenue,
           CAST(coalesce(r.deals, 0) AS BIGINT) AS TotalDeals
    FROM spend s LEFT JOIN revenue r ON s.CampaignName = r.CampaignName
)
SELECT *,
       CASE WHEN TotalSpend > 0 THEN round_even(TotalRevenue / TotalSpend * 100, 0) / 100 ELSE 0.0::DOUBLE END AS ROAS,
       CASE WHEN TotalDeals > 0 THEN round_even(TotalSpend / TotalDeals * 100, 0) / 100 ELSE 0.0::DOUBLE END AS AvgCPA
FROM roi WHERE TotalSpend > 0
