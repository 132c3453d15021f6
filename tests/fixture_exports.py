"""A small hand-made set of the four exports, covering the business rules'
edge cases. All names, IDs and amounts are made up for the tests."""

from __future__ import annotations

from pathlib import Path

DEALS_CSV = """OpportunityID,AccountName,Amount,CloseDate,OwnerName,StageName,ProductType,LeadSource
006AAAAAAAAAAAA,"Acme, Inc",120000,2025-08-01,Rep A,Closed Won,SaaS License,Google Ads
006BBBBBBBBBBBB,Birch,60000,2025-09-01,Rep B,Closed Won,Hardware,LinkedIn Ads
006CCCCCCCCCCCC,Cedar,50000,2025-09-20,Rep A,Closed Won,Consulting Hours,Google Search CPC
006DDDDDDDDDDDD,Dune,9000,2025-09-05,Rep B,Closed Lost,Hardware,Google Ads
006EEEEEEEEEEEE,Elm,oops,2025-09-05,Rep B,Closed Won,Hardware,Google Ads
006FFFFFFFFFFFF,Fir,1000,2025-10-01,,Closed Won,,Google Ads Display
006GGGGGGGGGGGGxyz,Gum,100.50,2025-10-01,Rep C,Closed Won,Hardware,Facebook Ads
"""

PAYMENTS_CSV = """PaymentID,Amount,PaymentDate,Description,Status
p01,70000,2025-08-15,Payment for OppID 006AAAAAAAAAAAA,succeeded
p02,50000,2025-09-30,"Acme, Inc Pymt 2 (Opp 006AAAAAAAAAAAA)",succeeded
p03,60000,2025-09-10,Payment for OppID 006BBBBBBBBBBBB,succeeded
p04,1000,2025-10-01,Payment for OppID 006BBBBBBBBBBBB,succeeded
p05,50000,2025-10-01,Payment for OppID 006CCCCCCCCCCCC,succeeded
p06,1000,2025-10-20,REFUND Payment for OppID 006BBBBBBBBBBBB,refunded
p07,500,2026-01-05,REFUND Payment for OppID 006BBBBBBBBBBBB,refunded
p08,9000,2025-09-15,Payment for OppID 006DDDDDDDDDDDD,succeeded
p09,400,2025-09-15,Payment for OppID 006EEEEEEEEEEEE,succeeded
p10,1000,2025-10-10,Payment for OppID 006FFFFFFFFFFFF,succeeded
p11,100.50,2025-12-31,Payment for OppID 006GGGGGGGGGGGGxyz,succeeded
p12,700,2025-10-02,Cedar Pymt Ref:CCCCCCCCCC,succeeded
p13,800,2025-08-20,Payment for OppID 006AAAAAAAAAAAA,failed
p14,bad,2025-08-21,Payment for OppID 006AAAAAAAAAAAA,succeeded
p15,300,2025-08-22,Payment for OppID 006AAAAAAAAAAAAZ,succeeded
p16,200,2025-08-23,,succeeded
"""

TOUCHES_CSV = """ContactEmail,TouchpointDate,CampaignSource,ActionType,AssociatedOpportunityID
hot@example.com,2025-07-01 00:00:00,Webinar,Demo Requested,006AAAAAAAAAAAA
hot@example.com,2025-07-02 00:00:00,Webinar,Trial Started,006AAAAAAAAAAAA
hot@example.com,2025-07-03 00:00:00,Webinar,Pricing Page Viewed,
form@example.com,2025-07-03 00:00:00,Referral,Contact Us Form Submitted,
form@example.com,2025-07-04 00:00:00,Referral,Form Submitted,
repeat@example.com,2025-07-04 00:00:00,Referral,Pricing Page Viewed,
repeat@example.com,2025-07-04 00:00:00,Referral,Pricing Page Viewed,
mid@example.com,not a date,Webinar,Webinar Attended,
mid@example.com,2025-07-05 00:00:00,Webinar,Case Study Downloaded,
cold@example.com,2025-07-06 00:00:00,Referral,,
,2025-07-07 00:00:00,Referral,Demo Requested,
"""

ADS_CSV = """CampaignID,CampaignName,Date,Spend,SourcePlatform,Impressions,Clicks
GA_123,Google Search - Core Keywords,2025-08-01,100,Google Ads,5000,100
GA_123,Google Search - Core Keywords,2025-08-02,200,Google Ads,7000,200.0
GA_123,Google Search - Core Keywords,2025-08-03,999,Google Ads,1000,x
GA_456,Google Ads Display,2025-08-01,0,Google Ads,0,0
LI_XYZ,LinkedIn Ads - Prospecting,2025-08-01,50,LinkedIn Ads,9000,400
FB_DEF,Facebook - Lookalike Audience,2025-08-01,40,Facebook Ads,900,0
"""

EXPORTS = {
    "crm_deals": DEALS_CSV,
    "finance_payments": PAYMENTS_CSV,
    "marketing_touches": TOUCHES_CSV,
    "ad_spend": ADS_CSV,
}


def write_fixture(folder: Path, deals_csv: str = DEALS_CSV) -> Path:
    """Write the four exports as ``<table>.csv`` files into ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, text in EXPORTS.items():
        (folder / f"{table}.csv").write_text(deals_csv if table == "crm_deals" else text)
    return folder
