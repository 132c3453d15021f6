SELECT * FROM lead_flags
