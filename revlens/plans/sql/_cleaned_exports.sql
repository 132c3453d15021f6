-- Cleaned exports, the row-level reconciliation and the commission audit as
-- common table expressions (DuckDB). Raw exports are the views crm_deals,
-- finance_payments, marketing_touches and ad_spend, all text.
deals AS (
    SELECT OpportunityID, AccountName,
           TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DOUBLE) AS Amount,
           CAST(strptime(CloseDate, '%Y-%m-%d') AS TIMESTAMP) AS CloseDate,
           OwnerName, StageName, ProductType, LeadSource
    FROM crm_deals
    WHERE regexp_full_match(Amount, '\s*[+-]?[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?\s*')
),
payments AS (
    SELECT PaymentID,
           TRY_CAST(regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS DOUBLE) AS Amount,
           CAST(strptime(PaymentDate, '%Y-%m-%d') AS TIMESTAMP) AS PaymentDate,
           Description, Status,
           nullif(regexp_extract(Description, '006[a-zA-Z0-9]{12,15}'), '') AS ExtractedOppID
    FROM finance_payments
    WHERE regexp_full_match(Amount, '\s*[+-]?[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?\s*')
      AND /* payments filter */ TRUE
),
touches AS (
    SELECT ContactEmail,
           CASE WHEN regexp_full_match(TouchpointDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(TouchpointDate, '%Y-%m-%d %H:%M:%S') END AS TouchpointDate,
           CampaignSource, ActionType,
           coalesce(AssociatedOpportunityID, 'MISSING') AS AssociatedOpportunityID
    FROM marketing_touches
),
ads AS (
    SELECT CampaignID, CampaignName,
           CAST(strptime(Date, '%Y-%m-%d') AS TIMESTAMP) AS Date,
           TRY_CAST(regexp_replace(Spend, '^\s+|\s+$', '', 'g') AS DOUBLE) AS Spend,
           SourcePlatform,
           CAST(trunc(TRY_CAST(regexp_replace(Impressions, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) AS Impressions,
           CAST(trunc(TRY_CAST(regexp_replace(Clicks, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) AS Clicks
    FROM ad_spend
    WHERE regexp_full_match(Spend, '\s*[+-]?[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?\s*')
      AND regexp_full_match(Impressions, '\s*[+-]?[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?\s*')
      AND regexp_full_match(Clicks, '\s*[+-]?[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?\s*')
),
won AS (
    SELECT * FROM deals WHERE StageName = 'Closed Won'
),
recon AS (
    SELECT p.PaymentID, p.Amount AS Amount_payment, p.PaymentDate, p.Description, p.Status,
           p.ExtractedOppID, w.OpportunityID, w.AccountName, w.Amount AS Amount_deal, w.CloseDate,
           w.OwnerName, w.StageName, w.ProductType, w.LeadSource
    FROM payments p LEFT JOIN won w ON p.ExtractedOppID = w.OpportunityID
    WHERE p.Status = 'succeeded'
),
audit AS (
    SELECT r.*,
           CASE WHEN r.OpportunityID IS NULL THEN 0.0::DOUBLE
                ELSE CAST(printf('%.2f', r.Amount_payment * CASE r.ProductType
                        WHEN 'SaaS License' THEN 0.05::DOUBLE + 0.02::DOUBLE
                        WHEN 'Hardware' THEN 0.05::DOUBLE - 0.02::DOUBLE
                        ELSE 0.05::DOUBLE END) AS DOUBLE) END AS BaseCommission,
           coalesce(r.OpportunityID IN (SELECT ExtractedOppID FROM payments
                     WHERE Status = 'refunded' AND ExtractedOppID IS NOT NULL), false) AS DealHasRefund
    FROM recon r
),
rq_totals AS (
    SELECT OwnerName, last_day(date_trunc('quarter', PaymentDate) + INTERVAL 2 MONTH) AS PaymentDate,
           sum(CAST(Amount_payment AS DECIMAL(28,6))) AS paid,
           sum(CAST(BaseCommission AS DECIMAL(28,6))) AS base
    FROM audit
    WHERE OpportunityID IS NOT NULL AND OwnerName IS NOT NULL AND PaymentDate IS NOT NULL
    GROUP BY 1, 2
),
rq_refunds AS (
    SELECT w.OwnerName, last_day(date_trunc('quarter', p.PaymentDate) + INTERVAL 2 MONTH) AS PaymentDate,
           sum(CAST(p.Amount AS DECIMAL(28,6))) AS refunded
    FROM payments p JOIN won w ON p.ExtractedOppID = w.OpportunityID
    WHERE p.Status = 'refunded' AND w.OwnerName IS NOT NULL AND p.PaymentDate IS NOT NULL
    GROUP BY 1, 2
),
rq_clawbacks AS (
    SELECT OwnerName, last_day(date_trunc('quarter', PaymentDate) + INTERVAL 2 MONTH) AS PaymentDate,
           sum(CAST(BaseCommission AS DECIMAL(28,6))) AS clawed
    FROM audit
    WHERE DealHasRefund AND OwnerName IS NOT NULL AND PaymentDate IS NOT NULL
    GROUP BY 1, 2
),
statement AS (
    SELECT t.OwnerName, t.PaymentDate, CAST(t.paid AS DOUBLE) AS TotalPaid, t.base,
           coalesce(r.refunded, 0) AS refunded, coalesce(c.clawed, 0) AS clawed
    FROM rq_totals t
    LEFT JOIN rq_refunds r ON t.OwnerName = r.OwnerName AND t.PaymentDate = r.PaymentDate
    LEFT JOIN rq_clawbacks c ON t.OwnerName = c.OwnerName AND t.PaymentDate = c.PaymentDate
),
commission AS (
    SELECT OwnerName, PaymentDate, TotalPaid,
           CAST(base AS DOUBLE) AS TotalBaseCommission,
           CAST(printf('%.2f', CASE
                WHEN TotalPaid > 100000 THEN (TotalPaid - 100000.0::DOUBLE) * 0.02::DOUBLE + 500.0::DOUBLE
                WHEN TotalPaid > 50000 THEN (TotalPaid - 50000.0::DOUBLE) * 0.01::DOUBLE
                ELSE 0.0::DOUBLE END) AS DOUBLE) AS TierBonus,
           CAST(refunded AS DOUBLE) AS TotalRefundAmount,
           CAST(clawed AS DOUBLE) AS TotalClawback,
           base, clawed
    FROM statement
),
credited AS (
    SELECT *, CASE LeadSource
                  WHEN 'Google Ads' THEN 'Google Search - Core Keywords'
                  WHEN 'Facebook Ads' THEN 'Facebook - Retargeting Q4'
                  WHEN 'LinkedIn Ads' THEN 'LinkedIn Ads - Prospecting' END AS Alias
    FROM won
),
lead_flags AS (
    SELECT ContactEmail,
           CAST(max(CASE WHEN ActionType = 'Demo Requested' THEN 1 ELSE 0 END) AS INTEGER) AS DemoRequested,
           CAST(max(CASE WHEN ActionType = 'Trial Started' THEN 1 ELSE 0 END) AS INTEGER) AS TrialStarted,
           CAST(max(CASE WHEN ActionType = 'Contact Us Form Submitted' THEN 1 ELSE 0 END) AS INTEGER) AS ContactUsFormSubmitted,
           CAST(max(CASE WHEN ActionType = 'Pricing Page Viewed' THEN 1 ELSE 0 END) AS INTEGER) AS PricingPageViewed,
           CAST(max(CASE WHEN ActionType = 'Case Study Downloaded' THEN 1 ELSE 0 END) AS INTEGER) AS CaseStudyDownloaded,
           CAST(max(CASE WHEN ActionType = 'Webinar Attended' THEN 1 ELSE 0 END) AS INTEGER) AS WebinarAttended,
           count(*) AS Touches
    FROM touches
    WHERE ContactEmail IS NOT NULL
    GROUP BY ContactEmail
),
lead_scores AS (
    SELECT ContactEmail,
           CAST(least(100, Touches + 50 * DemoRequested + 40 * TrialStarted + 30 * ContactUsFormSubmitted
                 + 20 * PricingPageViewed + 10 * CaseStudyDownloaded + 10 * WebinarAttended) AS BIGINT) AS LeadScore
    FROM lead_flags
),
spend AS (
    SELECT CampaignName,
           CAST(sum(CAST(Spend AS DECIMAL(28,6))) AS DOUBLE) AS TotalSpend,
           CAST(sum(Impressions) AS BIGINT) AS TotalImpressions,
           CAST(sum(Clicks) AS BIGINT) AS TotalClicks
    FROM ads
    GROUP BY CampaignName
)
