"""tessera: batch and streaming analytics jobs over movie, trip, video, staff, product and matrix data, on Spark."""

__version__ = "0.1.0"
