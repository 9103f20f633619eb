SELECT "timestamp", category AS language, count FROM ${feeds} WHERE feed = 'language_data'
