"""tierflow: bronze, silver and gold layers for paged REST data on Spark.

Pages fetched from a paged REST source land as raw text (bronze), are parsed,
typed and upserted by key into a partitioned table (silver), and are counted
into sorted reports published as SQL views (gold).  Everything is expressed
with the DataFrame, SQL and Structured Streaming APIs so that Catalyst plans
the work and it scales with the cluster.
"""

__version__ = "0.1.0"
