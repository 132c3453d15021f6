SELECT OwnerName, PaymentDate, CAST(paid AS DOUBLE) AS TotalPaid, CAST(base AS DOUBLE) AS TotalBaseCommission
FROM rq_totals
