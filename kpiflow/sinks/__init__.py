"""File sinks: save modes, partition overwrite, file caps, dead letters, multi-output."""
