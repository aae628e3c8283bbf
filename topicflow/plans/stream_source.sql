-- Every topic record once, value unchanged.
SELECT kafka_partition, kafka_offset, value FROM tweet_messages
