SELECT "timestamp", category AS type, count FROM ${feeds} WHERE feed = 'types_data'
