"""Data sources and sinks: tables, topics, stores, endpoints and shared scratch space."""
