, exposed AS (
    SELECT DISTINCT ExtractedOppID FROM payments
    WHERE Status = 'refunded' AND ExtractedOppID IS NOT NULL
      AND CAST(PaymentDate AS DATE) BETWEEN DATE '2025-09-30' - 90 AND DATE '2025-09-30'
)
SELECT OwnerName, count(DISTINCT OpportunityID) AS RefundedDeals,
       CAST(sum(CAST(BaseCommission AS DECIMAL(28,6))) AS DOUBLE) AS ExposedCommission
FROM audit
WHERE OpportunityID IN (SELECT ExtractedOppID FROM exposed) AND OwnerName IS NOT NULL
  AND CAST(PaymentDate AS DATE) <= DATE '2025-09-30'
GROUP BY OwnerName
