, names AS (
    SELECT AccountName, count(DISTINCT OpportunityID) AS Deals, regexp_replace(lower(AccountName), '[^\p{L}\p{Nd}]', '', 'g') AS Core
    FROM deals WHERE AccountName IS NOT NULL GROUP BY AccountName
)
SELECT a.AccountName AS NameA, b.AccountName AS NameB, a.Core = b.Core AS SameCore, a.Deals AS DealsA, b.Deals AS DealsB
FROM names a JOIN names b ON a.AccountName < b.AccountName AND abs(length(a.Core) - length(b.Core)) <= 1
WHERE a.Core <> '' AND b.Core <> '' AND damerau_levenshtein(a.Core, b.Core) <= 1
