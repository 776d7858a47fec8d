"""Validation and reports on sources, retrievals and online tables."""
