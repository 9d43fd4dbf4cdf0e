"""Structured Streaming jobs: continuous ingest, roll-up and warehouse loads."""
