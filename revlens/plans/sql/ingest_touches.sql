SELECT * FROM touches
