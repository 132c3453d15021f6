, clawed AS (
    SELECT OpportunityID, count(*) AS ClawedPayments,
           sum(CAST(BaseCommission AS DECIMAL(28,6))) AS ClawedCommission
    FROM audit WHERE DealHasRefund GROUP BY OpportunityID
),
refund_rows AS (
    SELECT ExtractedOppID, count(*) AS Refunds, sum(CAST(Amount AS DECIMAL(28,6))) AS RefundedAmount,
           min(PaymentDate) AS FirstRefund, max(PaymentDate) AS LastRefund
    FROM payments WHERE Status = 'refunded' AND ExtractedOppID IS NOT NULL GROUP BY ExtractedOppID
)
SELECT c.OpportunityID, c.ClawedPayments, CAST(c.ClawedCommission AS DOUBLE) AS ClawedCommission,
       coalesce(r.Refunds, 0) AS Refunds, CAST(coalesce(r.RefundedAmount, 0) AS DOUBLE) AS RefundedAmount,
       r.FirstRefund, r.LastRefund
FROM clawed c LEFT JOIN refund_rows r ON c.OpportunityID = r.ExtractedOppID
