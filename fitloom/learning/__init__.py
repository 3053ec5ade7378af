"""Model training and scoring on Spark.

Samples stay on the executors. The driver holds only parameters and optimizer state, whose
size depends on the model and is checked before broadcasting.
"""
