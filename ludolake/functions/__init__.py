"""Native column expressions for row-level logic that runs in the JVM."""
