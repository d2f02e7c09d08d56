"""Readers and writers: raw tables, topics (Kafka or files) and keyed tables."""
