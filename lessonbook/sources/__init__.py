"""Sources and sinks: declared schemas, typed scans and table writers."""
