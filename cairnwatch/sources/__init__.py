"""Data sources and sinks: tables, versioned folders, brokers and stores."""
