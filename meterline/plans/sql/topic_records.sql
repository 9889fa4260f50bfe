-- Every broker record of the topic, once, unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM antenna_messages
