SELECT "timestamp", count FROM ${feeds} WHERE feed = 'tweet_count_data'
