, g AS (
    SELECT LeadSource, last_day(date_trunc('quarter', CloseDate) + INTERVAL 2 MONTH) AS CloseQuarter,
           count(*) FILTER (WHERE StageName = 'Closed Won') AS Won,
           count(*) FILTER (WHERE StageName = 'Closed Lost') AS Lost,
           count(*) FILTER (WHERE StageName IS NULL OR StageName NOT IN ('Closed Won', 'Closed Lost')) AS Other,
           CAST(coalesce(sum(CAST(Amount AS DECIMAL(28,6))) FILTER (WHERE StageName = 'Closed Won'), 0) AS DOUBLE) AS WonAmount
    FROM deals WHERE CloseDate IS NOT NULL
    GROUP BY 1, 2
)
SELECT LeadSource, CloseQuarter, Won, Lost, Other, WonAmount,
       CASE WHEN Won + Lost > 0 THEN round_even(Won / (Won + Lost) * 100, 0) / 100 END AS WinRate
FROM g
