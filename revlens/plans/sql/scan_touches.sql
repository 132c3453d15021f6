SELECT * FROM marketing_touches
