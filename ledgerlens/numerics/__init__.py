"""Small NumPy routines that run inside Spark tasks on one bounded group at a time."""
