"""Structured Streaming implementations of ingestion, registration and audit monitoring."""
