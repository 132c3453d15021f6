SELECT count(*) AS Processed,
       count(*) FILTER (WHERE OpportunityID IS NULL) AS Unmatched,
       count(*) FILTER (WHERE DealHasRefund) AS RefundFlagged
FROM audit
