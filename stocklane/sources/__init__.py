"""Sources and sinks: file listing and reading, column gate, database tables, landing zone, raw scans."""
