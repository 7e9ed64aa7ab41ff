"""Job output tables and the shared folder for intermediate results."""
