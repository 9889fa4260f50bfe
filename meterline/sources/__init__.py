"""Where data comes from and goes to: tables, the topic, the lake, the store."""
