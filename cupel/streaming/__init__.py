"""Structured Streaming flows that checkpoint to shared storage and resume after a restart."""
