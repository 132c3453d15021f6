SELECT PaymentID, Amount_payment, PaymentDate, Description, Status, ExtractedOppID, OpportunityID,
       AccountName, Amount_deal, CloseDate, OwnerName, StageName, ProductType, LeadSource
FROM recon
