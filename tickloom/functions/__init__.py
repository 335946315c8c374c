"""Column expressions: event time, Arrow payloads and latency log lines."""
