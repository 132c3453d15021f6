SELECT r.OwnerName, r.PaymentDate, CAST(r.refunded AS DOUBLE) AS TotalRefundAmount
FROM rq_refunds r
WHERE NOT EXISTS (SELECT 1 FROM rq_totals t WHERE t.OwnerName = r.OwnerName AND t.PaymentDate = r.PaymentDate)
