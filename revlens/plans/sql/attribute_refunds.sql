SELECT p.PaymentID, p.Amount AS Amount_payment, p.PaymentDate, p.Description, p.Status,
       p.ExtractedOppID, w.OpportunityID, w.AccountName, w.Amount AS Amount_deal, w.CloseDate,
       w.OwnerName, w.StageName, w.ProductType, w.LeadSource
FROM payments p JOIN won w ON p.ExtractedOppID = w.OpportunityID
WHERE p.Status = 'refunded'
