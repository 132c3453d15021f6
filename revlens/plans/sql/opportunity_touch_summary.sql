SELECT AssociatedOpportunityID, count(*) AS Touches, count(DISTINCT ContactEmail) AS Contacts,
       min(TouchpointDate) AS FirstTouch, max(TouchpointDate) AS LastTouch
FROM touches
WHERE AssociatedOpportunityID IN (SELECT OpportunityID FROM won)
GROUP BY AssociatedOpportunityID
