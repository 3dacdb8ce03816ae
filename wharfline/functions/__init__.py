"""Expression builders for settings, paths, delimited text, JSON Lines and type inference.

Most take and return Spark SQL strings. Spark parses a SQL expression in one call, whereas building
the same tree from Column objects takes a dozen JVM calls per node, which adds seconds to
every batch. Names and values from source files are never interpolated into SQL.
"""
