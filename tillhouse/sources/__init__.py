"""Data sources and sinks: drop folders, archives, the warehouse and databases."""
