, per_id AS (
    SELECT ExtractedOppID, min(PaymentDate) AS first_paid, max(PaymentDate) AS last_paid
    FROM payments
    WHERE Status = 'succeeded' AND ExtractedOppID IS NOT NULL AND PaymentDate IS NOT NULL
    GROUP BY ExtractedOppID
)
SELECT w.OwnerName, last_day(date_trunc('quarter', w.CloseDate) + INTERVAL 2 MONTH) AS CloseQuarter,
       count(*) AS Deals, count(p.first_paid) AS PaidDeals,
       round_even(avg(date_diff('day', w.CloseDate, p.first_paid)) * 100, 0) / 100 AS AvgDaysToFirstPayment,
       CAST(max(date_diff('day', w.CloseDate, p.last_paid)) AS INTEGER) AS MaxDaysToLastPayment
FROM won w LEFT JOIN per_id p ON w.OpportunityID = p.ExtractedOppID
WHERE w.OwnerName IS NOT NULL AND w.CloseDate IS NOT NULL
GROUP BY 1, 2
