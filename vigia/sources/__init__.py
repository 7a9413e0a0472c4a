"""Sources and sinks: input tables, request tables, fetching and the snapshot store."""
