"""Validate raw records and parse them into typed rows."""
