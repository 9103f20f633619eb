WITH posts AS ${stored_tweets}
SELECT created, platform FROM ${post_platforms}
