"""ridelens: ride-booking analytics on Spark.

Loads raw booking exports, cleans and profiles them, and computes chart-ready
tables on demand, price, arrival time, distance, cancellations and customers.
Everything is expressed with the DataFrame API so Catalyst plans the work and
every job scales out with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
