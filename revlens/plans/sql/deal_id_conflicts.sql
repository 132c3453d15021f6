, whole AS (
    SELECT OpportunityID, StageName, count(*) AS copies
    FROM crm_deals
    GROUP BY OpportunityID, AccountName, Amount, CloseDate, OwnerName, StageName, ProductType, LeadSource
)
SELECT OpportunityID, CAST(sum(copies) AS BIGINT) AS Rows, count(*) AS DistinctRows,
       array_to_string(list_sort(list(DISTINCT StageName) FILTER (WHERE StageName IS NOT NULL)), '|') AS Stages
FROM whole GROUP BY OpportunityID HAVING sum(copies) >= 2
