"""Schema-independent DataFrame operators.

Nothing here knows the audit's column names: each operator takes column
names or Column expressions and returns a new DataFrame.
"""
