"""Column expressions shared by the operators.  All are built-in Spark SQL
functions, so they run inside whole-stage code generation."""
from flowguard.functions.names import base_name

__all__ = ["base_name"
           ]
