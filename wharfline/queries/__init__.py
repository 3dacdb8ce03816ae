"""Predefined jobs and reports over a snapshot of the retail data lake.

Each takes a Spark session and a snapshot folder, and returns a DataFrame. Jobs that
modify data run in a sandbox, never on the snapshot itself.
"""
