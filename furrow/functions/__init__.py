"""Column expressions that use only Spark's built-in functions.

Arguments typed `str` accept a column name or any SQL expression. The cleaning functions are written
in SQL because each Column API call is a JVM round trip, and building a panel would take hundreds.
"""
