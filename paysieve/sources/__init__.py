"""Sources and sinks: table definitions, the warehouse, the message topic and text files."""
