"""Sources and sinks: datasets, topics, file directories, lake tables and the SQL catalog."""
