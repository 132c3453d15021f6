SELECT * FROM ad_spend
