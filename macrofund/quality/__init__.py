"""Data-quality checks on deliveries, bronze sources and derived tables."""
