, marked AS (
    SELECT *, coalesce(TouchpointDate - lag(TouchpointDate) OVER w >= INTERVAL 168 HOUR, true) AS Opens
    FROM touches WHERE ContactEmail IS NOT NULL AND TouchpointDate IS NOT NULL
    WINDOW w AS (PARTITION BY ContactEmail ORDER BY TouchpointDate)
),
numbered AS (
    SELECT *, sum(Opens::INTEGER) OVER (PARTITION BY ContactEmail ORDER BY TouchpointDate, Opens DESC ROWS UNBOUNDED PRECEDING) AS Period FROM marked
)
SELECT ContactEmail, min(TouchpointDate) AS FirstTouch, max(TouchpointDate) AS LastTouch, count(*) AS Touches,
       count(*) FILTER (WHERE ActionType IN ('Demo Requested', 'Pricing Page Viewed', 'Contact Us Form Submitted', 'Trial Started')) AS HighIntentTouches
FROM numbered GROUP BY ContactEmail, Period
