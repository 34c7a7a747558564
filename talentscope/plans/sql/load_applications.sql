SELECT * FROM applications
