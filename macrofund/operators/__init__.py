"""General-purpose DataFrame operators with no fund-specific logic."""
