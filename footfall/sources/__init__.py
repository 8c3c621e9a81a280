"""Readers for the tracking topic, the lookup file, the archive and stored tables."""
