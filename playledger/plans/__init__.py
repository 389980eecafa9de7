"""Runnable jobs and reports. Each takes a session and the folder of raw feeds and returns its result.

Jobs that store tables take an ``out_dir``; without one they work in a scratch folder that lasts as
long as the application. Reports that take a ``marts_dir`` read the marts stored there instead of
deriving them from the raw feeds, which is how to run them on large data.
"""
