SELECT DISTINCT ExtractedOppID FROM payments WHERE Status = 'refunded' AND ExtractedOppID IS NOT NULL
