SELECT * EXCLUDE (is_retweet) FROM ${classified_lines}
