SELECT PaymentID, Amount_payment AS Amount, PaymentDate, Description, Status, ExtractedOppID
FROM recon WHERE OpportunityID IS NULL
