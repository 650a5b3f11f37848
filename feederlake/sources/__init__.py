"""Readers: stored layers, landed feed pages and the paged feature-service source."""
