, outcomes AS (
    SELECT OpportunityID, bool_or(StageName = 'Closed Won') AS IsWon
    FROM deals WHERE StageName IN ('Closed Won', 'Closed Lost') GROUP BY OpportunityID
),
touched AS (
    SELECT DISTINCT ActionType, AssociatedOpportunityID FROM (
        SELECT ActionType, AssociatedOpportunityID FROM marketing_touches
        UNION ALL SELECT ActionType, AssociatedOpportunityID FROM lost_deal_touches
    ) WHERE ActionType IS NOT NULL
)
SELECT ActionType, count(*) FILTER (WHERE IsWon) AS Won, count(*) FILTER (WHERE NOT IsWon) AS Lost,
       count(*) FILTER (WHERE IsWon) / count(*) AS WinRate,
       CAST(CASE ActionType WHEN 'Demo Requested' THEN 50 WHEN 'Trial Started' THEN 40
            WHEN 'Contact Us Form Submitted' THEN 30 WHEN 'Pricing Page Viewed' THEN 20
            WHEN 'Case Study Downloaded' THEN 10 WHEN 'Webinar Attended' THEN 10 ELSE 0 END AS INTEGER) AS Weight
FROM touched JOIN outcomes ON AssociatedOpportunityID = OpportunityID
GROUP BY ActionType
