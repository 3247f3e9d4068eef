"""Column functions. All are built-in Spark expressions; none depends on the session's time zone or ANSI mode."""
