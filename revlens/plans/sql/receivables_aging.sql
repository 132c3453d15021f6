, sold AS (
    SELECT DISTINCT * FROM won WHERE Amount > 0 AND CloseDate <= TIMESTAMP '2025-12-31' AND regexp_matches(AccountName, '\S')
),
names AS (SELECT DISTINCT AccountName FROM sold),
paid AS (
    SELECT DISTINCT * FROM payments WHERE Status = 'succeeded' AND Amount > 0 AND PaymentDate <= TIMESTAMP '2025-12-31'
),
assigned AS (
    SELECT CAST(p.Amount AS DECIMAL(28,8)) AS Amount,
           coalesce((SELECT min(s.AccountName) FROM sold s WHERE s.OpportunityID = p.ExtractedOppID),
                    (SELECT max_by(n.AccountName, length(n.AccountName)) FROM names n WHERE starts_with(p.Description, n.AccountName || ' '))) AS AccountName
    FROM paid p
),
received AS (SELECT AccountName, sum(Amount) AS Received FROM assigned GROUP BY 1),
running AS (
    SELECT s.AccountName, date_diff('day', s.CloseDate, TIMESTAMP '2025-12-31') AS Age, CAST(s.Amount AS DECIMAL(28,8)) AS Amount,
           sum(CAST(s.Amount AS DECIMAL(28,8))) OVER (PARTITION BY s.AccountName ORDER BY s.CloseDate, s.OpportunityID, s.Amount
                                                     ROWS UNBOUNDED PRECEDING) AS upto,
           coalesce(r.Received, 0) AS Received
    FROM sold s LEFT JOIN received r ON s.AccountName = r.AccountName
),
open_deals AS (SELECT *, greatest(0, least(Amount, upto - Received)) AS Owed FROM running)
SELECT AccountName, CAST(round(sum(Amount), 2) AS DOUBLE) AS Booked, CAST(round(max(Received), 2) AS DOUBLE) AS Received,
       CAST(round(sum(CASE WHEN Age <= 30 THEN Owed ELSE 0 END), 2) AS DOUBLE) AS Owed30,
       CAST(round(sum(CASE WHEN Age BETWEEN 31 AND 60 THEN Owed ELSE 0 END), 2) AS DOUBLE) AS Owed60,
       CAST(round(sum(CASE WHEN Age BETWEEN 61 AND 90 THEN Owed ELSE 0 END), 2) AS DOUBLE) AS Owed90,
       CAST(round(sum(CASE WHEN Age > 90 THEN Owed ELSE 0 END), 2) AS DOUBLE) AS OwedOlder
FROM open_deals GROUP BY AccountName
