"""Storage backends for tables: files, relational databases and document stores."""
