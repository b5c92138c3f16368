"""Data sources: the input tables, the event log and replays of recorded tables."""
