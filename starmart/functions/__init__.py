"""Column expressions using only Spark built-ins. They behave the same with ANSI mode on or off."""
