"""General-purpose DataFrame operators not built into Spark. Each stays distributed under heavy key skew."""
