"""Plans for the mailing list, which is always delivered as a full snapshot."""
