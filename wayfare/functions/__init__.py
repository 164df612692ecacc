"""Column expressions: calendar fields, text parsing, route labels and JSON.

Each function returns a ``Column`` built from Spark SQL built-ins, so it runs
inside whole-stage code generation with no Python in the hot path.
"""
