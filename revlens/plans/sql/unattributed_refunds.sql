SELECT PaymentID, Amount, PaymentDate, Description, ExtractedOppID
FROM payments p
WHERE Status = 'refunded'
  AND (ExtractedOppID IS NULL OR NOT EXISTS (SELECT 1 FROM won w WHERE w.OpportunityID = p.ExtractedOppID))
