, dated_rates(Product, Since, Rate) AS (
    VALUES ('SaaS License', DATE '0001-01-01', 0.05::DOUBLE + 0.02::DOUBLE), ('SaaS License', DATE '2025-01-01', 0.08::DOUBLE),
           ('Hardware', DATE '0001-01-01', 0.05::DOUBLE - 0.02::DOUBLE), ('Hardware', DATE '2025-07-01', 0.02::DOUBLE),
           (NULL, DATE '0001-01-01', 0.05::DOUBLE)
),
dated_audit AS (
    SELECT a.OwnerName, last_day(date_trunc('quarter', a.PaymentDate) + INTERVAL 2 MONTH) AS PaymentDate, a.DealHasRefund,
           CAST(printf('%.2f', a.Amount_payment * (
               SELECT max_by(Rate, Since) FROM dated_rates r
               WHERE r.Since <= CAST(a.PaymentDate AS DATE)
                 AND r.Product IS NOT DISTINCT FROM CASE WHEN a.ProductType IN ('SaaS License', 'Hardware') THEN a.ProductType END
           )) AS DOUBLE) AS Base
    FROM audit a
    WHERE a.OpportunityID IS NOT NULL AND a.OwnerName IS NOT NULL AND a.PaymentDate IS NOT NULL
),
dated AS (
    SELECT OwnerName, PaymentDate, sum(CAST(Base AS DECIMAL(28,6))) AS base,
           sum(CASE WHEN DealHasRefund THEN CAST(Base AS DECIMAL(28,6)) ELSE 0 END) AS clawed
    FROM dated_audit GROUP BY ALL
)
SELECT c.OwnerName, c.PaymentDate, c.TotalPaid, CAST(d.base AS DOUBLE) AS TotalBaseCommission, c.TierBonus, c.TotalRefundAmount,
       CAST(d.clawed AS DOUBLE) AS TotalClawback,
       CAST(d.base + CAST(c.TierBonus AS DECIMAL(28,6)) - d.clawed AS DOUBLE) AS FinalCommission
FROM commission c JOIN dated d ON c.OwnerName = d.OwnerName AND c.PaymentDate = d.PaymentDate
