SELECT "timestamp", category AS platform, count FROM ${feeds} WHERE feed = 'platform_data'
