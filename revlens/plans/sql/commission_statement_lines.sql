SELECT OwnerName, last_day(date_trunc('quarter', PaymentDate) + INTERVAL 2 MONTH) AS PaymentDate, OpportunityID,
       CAST(sum(CAST(Amount_payment AS DECIMAL(28,6))) AS DOUBLE) AS Paid,
       CAST(sum(CAST(BaseCommission AS DECIMAL(28,6))) AS DOUBLE) AS Base,
       CAST(sum(CASE WHEN DealHasRefund THEN CAST(BaseCommission AS DECIMAL(28,6)) ELSE 0 END) AS DOUBLE) AS Clawed,
       count(*) AS Payments
FROM audit
WHERE OpportunityID IS NOT NULL AND OwnerName IS NOT NULL AND PaymentDate IS NOT NULL
GROUP BY 1, 2, 3
