"""General-purpose DataFrame primitives that preserve parallelism under heavy key skew."""
