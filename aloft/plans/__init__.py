"""Jobs: each reads the stored tables below one folder and returns a DataFrame.

Every job takes ``(spark, tables)``, where ``tables`` is the folder holding
``<name>.parquet`` for each stored table. Jobs that write (archives, status
tables, landed readings) write below the session's shared folder and return the
written table as read back.
"""
