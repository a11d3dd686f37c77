"""Structured Streaming jobs that keep tables and reports up to date as data arrives."""
