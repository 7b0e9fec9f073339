"""Clinical change data capture (CDC), analytics, privacy and cost jobs for Apache Spark."""
