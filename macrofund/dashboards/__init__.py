"""Dashboard cards. Each is a function that transforms a gold table into a small result set."""
