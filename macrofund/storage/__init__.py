"""Table storage: locations, writes and batch merges."""
