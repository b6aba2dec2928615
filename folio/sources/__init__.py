"""Sources and sinks: table sets, listings, file content, objects and folder objects."""
