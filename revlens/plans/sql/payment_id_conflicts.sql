, whole AS (
    SELECT PaymentID, Status, count(*) AS copies
    FROM finance_payments
    GROUP BY PaymentID, Amount, PaymentDate, Description, Status
)
SELECT PaymentID, CAST(sum(copies) AS BIGINT) AS Rows, count(*) AS DistinctRows,
       array_to_string(list_sort(list(DISTINCT Status) FILTER (WHERE Status IS NOT NULL)), '|') AS Statuses
FROM whole GROUP BY PaymentID HAVING sum(copies) >= 2
