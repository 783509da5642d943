"""Models fitted on warehouse data. Like the reports, each takes a SparkSession and a warehouse directory."""
