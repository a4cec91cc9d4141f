"""Link relational contact tables with a collection of profile documents, and keep them in sync."""
