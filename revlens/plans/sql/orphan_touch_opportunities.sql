SELECT AssociatedOpportunityID, count(*) AS Touches, count(DISTINCT ContactEmail) AS Contacts
FROM touches
WHERE AssociatedOpportunityID <> 'MISSING'
  AND AssociatedOpportunityID NOT IN (SELECT OpportunityID FROM deals)
GROUP BY AssociatedOpportunityID
