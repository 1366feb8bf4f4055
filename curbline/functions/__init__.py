"""Column expressions that use only built-in Spark functions.

None of them depends on the session time zone or on whether ANSI mode is enabled.
"""
