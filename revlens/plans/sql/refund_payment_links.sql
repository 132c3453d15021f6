, refunds AS (
    SELECT PaymentID, Amount, PaymentDate, Description,
           CASE WHEN starts_with(Description, 'REFUND ') THEN substr(Description, 8) END AS Target,
           CAST(length(regexp_extract(coalesce(Description, ''), '^((REFUND )*)', 1)) / 7 AS INTEGER) AS Depth
    FROM payments WHERE Status = 'refunded'
)
SELECT r.PaymentID, r.Amount, r.PaymentDate,
       (SELECT count(*) FROM payments c
        WHERE c.Description = r.Target AND c.Amount = r.Amount
          AND c.PaymentDate IS NOT NULL AND c.PaymentDate <= r.PaymentDate) AS Candidates,
       r.Depth
FROM refunds r
