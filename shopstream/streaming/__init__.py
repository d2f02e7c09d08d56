"""Structured Streaming jobs. Each job has a checkpoint folder and an idempotent keyed sink, so a
restart resumes from the last committed batch and a replayed batch leaves the tables unchanged."""
