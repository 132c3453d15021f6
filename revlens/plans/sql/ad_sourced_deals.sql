SELECT OpportunityID, AccountName, Amount, CloseDate, OwnerName, StageName, ProductType, LeadSource,
       coalesce(Alias, LeadSource) AS CampaignName
FROM credited
WHERE Alias IS NOT NULL OR LeadSource IN (SELECT CampaignName FROM ads)
