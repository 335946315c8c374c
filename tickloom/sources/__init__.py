"""Sources and sinks: brokers, logs and stored tables."""
