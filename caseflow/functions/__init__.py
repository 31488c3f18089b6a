"""Column functions shared by the operators (all Spark built-ins underneath)."""
