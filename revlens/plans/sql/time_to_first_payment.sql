, waits AS (
    SELECT last_day(date_trunc('quarter', d.Closed) + INTERVAL 2 MONTH) AS CloseQuarter,
           greatest(0, date_diff('day', d.Closed, coalesce(p.PaidOn, TIMESTAMP '2025-12-31'))) AS Days, p.PaidOn IS NOT NULL AS IsPaid
    FROM (SELECT OpportunityID, min(CloseDate) AS Closed FROM won GROUP BY 1 HAVING Closed <= TIMESTAMP '2025-12-31') d
    LEFT JOIN (SELECT ExtractedOppID, min(PaymentDate) AS PaidOn FROM payments
               WHERE Status = 'succeeded' AND PaymentDate <= TIMESTAMP '2025-12-31' GROUP BY 1) p
    ON d.OpportunityID = p.ExtractedOppID
),
steps AS (
    SELECT CloseQuarter, Days, count(*) FILTER (WHERE IsPaid) AS Paid,
           (SELECT count(*) FROM waits o WHERE o.CloseQuarter = w.CloseQuarter AND o.Days >= w.Days) AS AtRisk
    FROM waits w GROUP BY ALL HAVING Paid > 0
)
SELECT CloseQuarter, CAST(Days AS INTEGER) AS Days, AtRisk, Paid,
       product(1 - Paid / AtRisk) OVER (PARTITION BY CloseQuarter ORDER BY Days) AS UnpaidShare
FROM steps
