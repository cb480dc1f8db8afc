"""Readers and writers for the recordings, the event log and the feature tables."""
