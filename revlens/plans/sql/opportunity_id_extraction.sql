SELECT Description, any_value(ExtractedOppID) AS ExtractedOppID, count(*) AS Rows
FROM payments WHERE Description IS NOT NULL GROUP BY Description
