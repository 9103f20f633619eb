SELECT created, language FROM ${stored_tweets}
