"""Readers for the input feed formats. ``feeds.read_feed`` is the common entry point."""
