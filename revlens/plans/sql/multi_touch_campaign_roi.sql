, numbered AS (SELECT row_number() OVER () AS deal_row, * FROM won),
shares AS (
    SELECT CASE t.CampaignSource
               WHEN 'Google Ads' THEN 'Google Search - Core Keywords'
               WHEN 'Facebook Ads' THEN 'Facebook - Retargeting Q4'
               WHEN 'LinkedIn Ads' THEN 'LinkedIn Ads - Prospecting'
               ELSE t.CampaignSource END AS CampaignName,
           d.Amount / count(*) OVER (PARTITION BY d.deal_row) AS share
    FROM numbered d JOIN touches t ON t.AssociatedOpportunityID = d.OpportunityID
    WHERE t.CampaignSource IS NOT NULL AND CAST(t.TouchpointDate AS DATE) <= CAST(d.CloseDate AS DATE)
),
credit AS (SELECT CampaignName, count(*) AS Touches, sum(share) AS Revenue FROM shares GROUP BY CampaignName)
SELECT CampaignName, coalesce(Touches, 0) AS Touches, coalesce(Revenue, 0) AS CreditedRevenue,
       coalesce(TotalSpend, 0) AS TotalSpend,
       CASE WHEN TotalSpend > 0 THEN round_even(coalesce(Revenue, 0) / TotalSpend * 100, 0) / 100 ELSE 0 END AS ROAS
FROM spend FULL JOIN credit USING (CampaignName)
