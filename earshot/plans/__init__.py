"""Multi-step jobs that load and modify a store."""
