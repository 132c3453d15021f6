SELECT p.PaymentID, p.ExtractedOppID AS OpportunityID, p.Amount, p.PaymentDate,
       t.ContactEmail, t.TouchpointDate, t.CampaignSource, t.ActionType
FROM payments p JOIN touches t ON p.ExtractedOppID = t.AssociatedOpportunityID
WHERE p.Status = 'refunded' AND date_diff('day', t.TouchpointDate, p.PaymentDate) BETWEEN 0 AND 90
