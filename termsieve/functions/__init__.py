"""JVM-native column expressions for text processing, JSON validation, statistics and formatting."""
