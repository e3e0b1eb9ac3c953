"""Validate raw text cells and parse them into typed company records."""
