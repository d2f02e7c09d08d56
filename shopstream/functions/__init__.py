"""Column expressions shared by batch and streaming jobs. All run inside the JVM (no Python UDFs)."""
