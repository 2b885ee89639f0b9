"""Column expressions that use only built-in Spark functions and run without Python workers."""
