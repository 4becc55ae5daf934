"""Statistical models of vaccination coverage and subsequent cases.

Spark reduces the data to aggregates whose size depends on the model, or at most on the number of
dates. Only these small systems are solved locally.
"""
