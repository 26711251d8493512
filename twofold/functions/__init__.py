"""Scalar expressions, built as Spark SQL strings for ``selectExpr`` and ``expr``.

Wide tables need hundreds of expressions. SQL strings reach the JVM in a single Py4J call, whereas
each ``Column`` method takes several.
"""
