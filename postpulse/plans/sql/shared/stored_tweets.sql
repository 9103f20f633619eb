SELECT * REPLACE (make_timestamp(epoch_us(created)) AS created) FROM tweets
