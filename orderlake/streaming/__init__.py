"""Structured Streaming jobs: Silver orders, the region-month sales mart and
watermarked daily revenue, each restartable from its checkpoint."""
