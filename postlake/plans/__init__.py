"""Runnable jobs of the lake.

Each module holds DataFrame transforms (tables in, table out) and job functions
``name(spark, folder)`` that read the input tables from ``folder``, run the
transform and return the result as a DataFrame.  Jobs that publish write to the
lake root of the session (see ``postlake.session``), one fresh run folder per
call, and return what they stored.
"""
