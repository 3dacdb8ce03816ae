SELECT * FROM registered
