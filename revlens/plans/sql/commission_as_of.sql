SELECT OwnerName, PaymentDate, TotalPaid, TotalBaseCommission, TierBonus, TotalRefundAmount,
       TotalClawback, CAST(base + CAST(TierBonus AS DECIMAL(28,6)) - clawed AS DOUBLE) AS FinalCommission
FROM commission
