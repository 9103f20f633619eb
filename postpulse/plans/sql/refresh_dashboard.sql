SELECT * FROM ${feeds}
