SELECT * FROM ads
