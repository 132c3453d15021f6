, num AS (SELECT '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*' AS re)
SELECT 'crm_deals' AS SourceTable, OpportunityID AS RowKey, 'Amount' AS FailedColumns,
       coalesce(Amount, '') AS RawValues
FROM crm_deals, num WHERE NOT coalesce(regexp_full_match(Amount, num.re), false)
UNION ALL
SELECT 'finance_payments', PaymentID, 'Amount', coalesce(Amount, '')
FROM finance_payments, num WHERE NOT coalesce(regexp_full_match(Amount, num.re), false)
UNION ALL
SELECT 'ad_spend', CampaignID,
       array_to_string(list_filter([
           CASE WHEN NOT coalesce(regexp_full_match(Spend, num.re), false) THEN 'Spend' END,
           CASE WHEN NOT coalesce(regexp_full_match(Impressions, num.re), false) THEN 'Impressions' END,
           CASE WHEN NOT coalesce(regexp_full_match(Clicks, num.re), false) THEN 'Clicks' END], lambda x: x IS NOT NULL), ','),
       array_to_string(list_filter([
           CASE WHEN NOT coalesce(regexp_full_match(Spend, num.re), false) THEN coalesce(Spend, '') END,
           CASE WHEN NOT coalesce(regexp_full_match(Impressions, num.re), false) THEN coalesce(Impressions, '') END,
           CASE WHEN NOT coalesce(regexp_full_match(Clicks, num.re), false) THEN coalesce(Clicks, '') END], lambda x: x IS NOT NULL), ',')
FROM ad_spend, num
WHERE NOT (coalesce(regexp_full_match(Spend, num.re), false)
       AND coalesce(regexp_full_match(Impressions, num.re), false)
       AND coalesce(regexp_full_match(Clicks, num.re), false))
