"""Jobs that write output: publishing, reporting and table maintenance."""
