SELECT * FROM interactions
