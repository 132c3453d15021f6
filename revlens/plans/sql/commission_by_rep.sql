SELECT OwnerName,
       CAST(sum(CAST(CAST(base + CAST(TierBonus AS DECIMAL(28,6)) - clawed AS DOUBLE) AS DECIMAL(28,6))) AS DOUBLE) AS FinalCommission
FROM commission GROUP BY OwnerName
