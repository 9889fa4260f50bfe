"""The speed layer: Structured Streaming jobs and their exact batch replay."""
