"""Sources and sinks: declared schemas, table readers, CSV round trips and saved tables."""
