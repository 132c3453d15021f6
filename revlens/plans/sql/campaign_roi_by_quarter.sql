, s AS (
    SELECT CampaignName, last_day(date_trunc('quarter', Date) + INTERVAL 2 MONTH) AS Quarter,
           sum(CAST(Spend AS DECIMAL(28,6))) AS spend, sum(Clicks) AS clicks
    FROM ads WHERE Date IS NOT NULL GROUP BY 1, 2
),
r AS (
    SELECT coalesce(Alias, LeadSource) AS CampaignName,
           last_day(date_trunc('quarter', CloseDate) + INTERVAL 2 MONTH) AS Quarter,
           sum(CAST(Amount AS DECIMAL(28,6))) AS revenue, count(OpportunityID) AS deals
    FROM credited
    WHERE LeadSource IS NOT NULL AND CloseDate IS NOT NULL
      AND coalesce(Alias, LeadSource) IN (SELECT CampaignName FROM ads)
    GROUP BY 1, 2
)
SELECT coalesce(s.CampaignName, r.CampaignName) AS CampaignName, coalesce(s.Quarter, r.Quarter) AS Quarter,
       CAST(coalesce(s.spend, 0) AS DOUBLE) AS Spend, CAST(coalesce(s.clicks, 0) AS BIGINT) AS Clicks,
       CAST(coalesce(r.revenue, 0) AS DOUBLE) AS Revenue, CAST(coalesce(r.deals, 0) AS BIGINT) AS Deals,
       CASE WHEN coalesce(s.spend, 0) > 0
            THEN round_even(CAST(coalesce(r.revenue, 0) AS DOUBLE) / CAST(s.spend AS DOUBLE) * 100, 0) / 100
            ELSE 0.0::DOUBLE END AS ROAS
FROM s FULL OUTER JOIN r ON s.CampaignName = r.CampaignName AND s.Quarter = r.Quarter
