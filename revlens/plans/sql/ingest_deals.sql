SELECT * FROM deals
