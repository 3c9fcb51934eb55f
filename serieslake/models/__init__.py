"""Model fitting and iterative algorithms.

Spark handles partitioning and shuffling; numpy runs the numerical computation on one bounded group
or batch at a time.
"""
