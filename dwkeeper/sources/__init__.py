"""Reading and writing tables: files, JDBC databases, ORC snapshots and merges."""
