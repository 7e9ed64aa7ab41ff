"""Sources for listings and messages, and sinks for messages."""
