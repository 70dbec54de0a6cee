"""Data sources and sinks: tables, spool directories and replays."""
