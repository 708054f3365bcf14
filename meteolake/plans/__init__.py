"""Jobs: each reads the stored tables from a folder and composes operators.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs with a
sink write under a fresh folder of the session's checkpoint directory.
"""
