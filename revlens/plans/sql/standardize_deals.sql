, labels AS (
    SELECT 'stage' AS label, StageName AS variant FROM deals UNION ALL
    SELECT 'owner', OwnerName FROM deals UNION ALL
    SELECT 'product', ProductType FROM deals UNION ALL
    SELECT 'source', LeadSource FROM deals
),
standard AS (
    SELECT label, variant,
           first(variant) OVER (PARTITION BY label, lower(trim(variant, ' ')) ORDER BY count(*) DESC, encode(variant)) AS spelling
    FROM labels WHERE variant IS NOT NULL GROUP BY label, variant
)
SELECT OpportunityID, AccountName, Amount, CloseDate, o.spelling AS OwnerName, s.spelling AS StageName,
       p.spelling AS ProductType, l.spelling AS LeadSource
FROM deals d
LEFT JOIN standard o ON o.label = 'owner' AND o.variant = d.OwnerName
LEFT JOIN standard s ON s.label = 'stage' AND s.variant = d.StageName
LEFT JOIN standard p ON p.label = 'product' AND p.variant = d.ProductType
LEFT JOIN standard l ON l.label = 'source' AND l.variant = d.LeadSource
