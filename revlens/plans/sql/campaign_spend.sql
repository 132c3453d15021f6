SELECT CampaignName, TotalSpend, TotalImpressions, TotalClicks,
       CASE WHEN TotalClicks <> 0 THEN round_even(TotalSpend / TotalClicks * 100, 0) / 100
            WHEN TotalSpend = 0 THEN 0.0::DOUBLE
            WHEN TotalSpend > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS AvgCPC
FROM spend
