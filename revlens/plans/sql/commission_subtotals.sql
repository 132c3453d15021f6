SELECT concat_ws(',', CASE WHEN grouping(OwnerName) = 0 THEN 'OwnerName' END,
                 CASE WHEN grouping(ProductType) = 0 THEN 'ProductType' END,
                 CASE WHEN grouping(Quarter) = 0 THEN 'Quarter' END) AS Level,
       OwnerName, ProductType, Quarter,
       CAST(sum(CAST(Amount_payment AS DECIMAL(28,6))) AS DOUBLE) AS Paid,
       CAST(sum(CAST(BaseCommission AS DECIMAL(28,6))) AS DOUBLE) AS Base,
       CAST(sum(CASE WHEN DealHasRefund THEN CAST(BaseCommission AS DECIMAL(28,6)) ELSE 0 END) AS DOUBLE) AS Clawed
FROM (SELECT *, last_day(date_trunc('quarter', PaymentDate) + INTERVAL 2 MONTH) AS Quarter
      FROM audit WHERE OpportunityID IS NOT NULL AND OwnerName IS NOT NULL AND PaymentDate IS NOT NULL)
GROUP BY CUBE (OwnerName, ProductType, Quarter)
