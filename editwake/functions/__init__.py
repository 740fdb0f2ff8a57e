"""Column expressions that use only built-ins, so they run in the JVM for batch and streaming."""
