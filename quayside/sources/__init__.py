"""Sources and sinks: feed tables, landed archives, delimited text, JDBC, snapshots."""
