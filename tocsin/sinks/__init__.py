"""Output sinks: atomically published tables, the console and Kafka topics."""
