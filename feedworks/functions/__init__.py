"""Column expressions using Spark built-ins, independent of ANSI mode and the session time zone."""
