SELECT OwnerName, PaymentDate, CAST(clawed AS DOUBLE) AS TotalClawback FROM rq_clawbacks
