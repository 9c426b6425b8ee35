"""Sources and sinks: stream envelopes, staged export files, seed files, layer tables."""
