SELECT last_day(date_trunc('quarter', PaymentDate) + INTERVAL 2 MONTH) AS PaymentDate,
       count(*) AS Rows,
       count(OpportunityID) AS Matched,
       CAST(coalesce(sum(CAST(Amount_payment AS DECIMAL(28,6))) FILTER (WHERE OpportunityID IS NOT NULL), 0) AS DOUBLE) AS MatchedAmount,
       CAST(coalesce(sum(CAST(Amount_payment AS DECIMAL(28,6))) FILTER (WHERE OpportunityID IS NULL), 0) AS DOUBLE) AS UnmatchedAmount
FROM recon WHERE PaymentDate IS NOT NULL
GROUP BY 1
