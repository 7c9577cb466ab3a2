"""Scalar expressions over coordinates, text lines and timestamps.

The builders take and return Spark SQL strings. A distance to a list of centers has hundreds of
terms, and a SQL string needs one JVM call in total, whereas a Column needs several per term.
"""
