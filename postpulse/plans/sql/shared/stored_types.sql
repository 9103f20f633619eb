SELECT make_timestamp(epoch_us(created)) AS created, type FROM tweet_types
