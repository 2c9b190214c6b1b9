"""Data sources and storage: deliveries, feeds and the store."""
