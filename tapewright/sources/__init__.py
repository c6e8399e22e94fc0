"""Sources and sinks: input datasets, the message topic, the file stage, and the lake tables."""
