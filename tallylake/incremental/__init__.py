"""Incremental jobs that update stored tables from duplicate, late-arriving and corrected loads."""
