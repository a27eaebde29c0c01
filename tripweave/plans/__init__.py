"""Ready-made jobs. Each takes a session and a folder of input tables, and returns a DataFrame.

A job that writes takes an ``output_dir``. Without one it writes to a scratch folder that lasts as
long as the application. Where a job's result can be stated in plain SQL, ``sql/`` has that statement.
"""
