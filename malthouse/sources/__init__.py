"""Sources and sinks: table reads and writes, landed JSON files, the paged directory service."""
