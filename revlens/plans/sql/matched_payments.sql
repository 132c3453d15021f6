SELECT * FROM recon WHERE OpportunityID IS NOT NULL
