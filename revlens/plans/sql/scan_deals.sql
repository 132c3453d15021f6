SELECT * FROM crm_deals
