"""Reading tables and feeds, publishing tables, and scratch space on shared storage."""
