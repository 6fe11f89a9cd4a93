"""DataFrame-to-DataFrame operators.

Most accept ``by``, the grouping columns that identify independent datasets within one table, such as the
training and test sets of several splits. All groups are then processed in a single Spark job.
"""
