, cutoffs AS (
    SELECT DISTINCT last_day(date_trunc('quarter', PaymentDate) + INTERVAL 2 MONTH) AS Cutoff FROM payments WHERE PaymentDate IS NOT NULL
),
first_refunds AS (
    SELECT ExtractedOppID, min(coalesce(PaymentDate, TIMESTAMP '0001-01-01')) AS Since
    FROM payments WHERE Status = 'refunded' AND ExtractedOppID IS NOT NULL GROUP BY 1
),
statements AS (
    SELECT c.Cutoff, a.OwnerName, last_day(date_trunc('quarter', a.PaymentDate) + INTERVAL 2 MONTH) AS Quarter,
           CAST(sum(CAST(a.Amount_payment AS DECIMAL(28,6))) AS DOUBLE) AS paid,
           sum(CASE WHEN r.Since < c.Cutoff + INTERVAL 1 DAY THEN 0 ELSE CAST(a.BaseCommission AS DECIMAL(28,6)) END) AS kept
    FROM audit a
    JOIN cutoffs c ON a.PaymentDate < c.Cutoff + INTERVAL 1 DAY
    LEFT JOIN first_refunds r ON a.OpportunityID = r.ExtractedOppID
    WHERE a.OpportunityID IS NOT NULL AND a.OwnerName IS NOT NULL
    GROUP BY ALL
),
finals AS (
    SELECT Cutoff, OwnerName, Quarter,
           kept + CAST(printf('%.2f', CASE
                WHEN paid > 100000 THEN (paid - 100000.0::DOUBLE) * 0.02::DOUBLE + 500.0::DOUBLE
                WHEN paid > 50000 THEN (paid - 50000.0::DOUBLE) * 0.01::DOUBLE
                ELSE 0.0::DOUBLE END) AS DECIMAL(28,6)) AS final
    FROM statements
),
totals AS (
    SELECT OwnerName, Cutoff, sum(final) AS total,
           sum(CASE WHEN Quarter = Cutoff THEN final ELSE 0 END) AS earned
    FROM finals GROUP BY ALL
),
payouts AS (
    SELECT OwnerName, Cutoff AS PayoutDate, earned,
           total - earned - coalesce(lag(total) OVER (PARTITION BY OwnerName ORDER BY Cutoff), 0) AS adjustment
    FROM totals
)
SELECT OwnerName, PayoutDate, CAST(round(earned, 2) AS DOUBLE) AS Earned, CAST(round(adjustment, 2) AS DOUBLE) AS Adjustment,
       CAST(round(earned + adjustment, 2) AS DOUBLE) AS Payout
FROM payouts WHERE earned <> 0 OR adjustment <> 0
