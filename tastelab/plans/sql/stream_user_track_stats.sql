SELECT * FROM behaviour
