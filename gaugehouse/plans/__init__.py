"""Ready-made queries and job runs, each a function of a session and a folder of tables.

The folder may hold landed files, a store, or both. A plan wires its tables to operators or jobs and returns a
DataFrame. Plans never change their input: one that runs a job does so in a store of its own in the cluster's scratch
folder. Beside each module, a ``*_sql`` module states the same results in DuckDB SQL, for the tests to compare with.
"""
