"""Sources: tables, the message bus, landed files, tailed shard files, a database."""
