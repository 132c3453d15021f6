SELECT ActionType, count(*) AS Touches, count(DISTINCT ContactEmail) AS Leads,
       CAST(CASE ActionType WHEN 'Demo Requested' THEN 50 WHEN 'Trial Started' THEN 40
            WHEN 'Contact Us Form Submitted' THEN 30 WHEN 'Pricing Page Viewed' THEN 20
            WHEN 'Case Study Downloaded' THEN 10 WHEN 'Webinar Attended' THEN 10 ELSE 0 END AS INTEGER) AS Weight
FROM touches GROUP BY ActionType
