"""ridelake: batch and streaming Spark jobs for a ride-booking feed.

Raw CSV feeds are landed and staged as text, cast to a typed booking table with
the latest record per booking upserted incrementally, and modelled as a star
schema of customer and driver dimensions around a booking fact, with declared
data tests, profiling and reports. Every job is a composition of DataFrame
operations that Spark plans and distributes.
"""

__version__ = "0.1.0"
