SELECT * FROM deals
ORDER BY OpportunityID ASC NULLS FIRST, AccountName ASC NULLS FIRST, Amount ASC NULLS FIRST,
         CloseDate ASC NULLS FIRST, OwnerName ASC NULLS FIRST, StageName ASC NULLS FIRST,
         ProductType ASC NULLS FIRST, LeadSource ASC NULLS FIRST
LIMIT 5
