"""Data sources and sinks: landing folders, delivery inboxes and the warehouse."""
