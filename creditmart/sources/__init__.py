"""Reading sources and stores, month lists and partitioned sinks."""
