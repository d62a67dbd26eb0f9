"""The streaming pipeline: producer, consumer, and live tables that are updated as messages arrive."""
