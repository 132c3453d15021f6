SELECT OwnerName, PaymentDate, CAST(refunded AS DOUBLE) AS TotalRefundAmount FROM rq_refunds
