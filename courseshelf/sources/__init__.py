"""Data sources and sinks: input folders, stored tables and the two remote feeds."""
