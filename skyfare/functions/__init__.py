"""Column expressions shared by the operators.

Every helper returns a ``Column`` built from built-in Spark functions, so the
work stays inside whole-stage code generation; none of them is a Python UDF.
"""
