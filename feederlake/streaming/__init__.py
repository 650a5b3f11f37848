"""Structured Streaming jobs that keep tables and health figures current as pages and log rows land."""
