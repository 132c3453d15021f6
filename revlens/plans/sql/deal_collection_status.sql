, per_id AS (
    SELECT ExtractedOppID,
           sum(CAST(Amount AS DECIMAL(28,6))) FILTER (WHERE Status = 'succeeded') AS collected,
           sum(CAST(Amount AS DECIMAL(28,6))) FILTER (WHERE Status = 'refunded') AS refunded,
           count(*) FILTER (WHERE Status = 'succeeded') AS n
    FROM payments WHERE ExtractedOppID IS NOT NULL GROUP BY ExtractedOppID
)
SELECT w.OpportunityID, w.OwnerName, w.Amount AS BookedAmount,
       CAST(coalesce(p.collected, 0) AS DOUBLE) AS Collected,
       CAST(coalesce(p.refunded, 0) AS DOUBLE) AS Refunded,
       coalesce(p.n, 0) AS Payments
FROM won w LEFT JOIN per_id p ON w.OpportunityID = p.ExtractedOppID
