SELECT * FROM labeled
