SELECT OpportunityID,
       CAST(sum(CAST(Amount_payment AS DECIMAL(28,6))) AS DOUBLE) AS TotalPaid,
       min(OwnerName) AS OwnerName,
       coalesce(array_to_string(list_sort(list(CAST(year(PaymentDate) AS VARCHAR) || 'Q' || CAST(quarter(PaymentDate) AS VARCHAR))
                FILTER (WHERE PaymentDate IS NOT NULL)), ','), '') AS PaymentQuarter
FROM recon WHERE OpportunityID IS NOT NULL
GROUP BY OpportunityID
