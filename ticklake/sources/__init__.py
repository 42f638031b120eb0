"""Data sources and sinks: lake tables, topics, the exchange and databases."""
