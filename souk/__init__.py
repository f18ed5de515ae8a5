"""souk: a Spark-native analytics engine for online-marketplace orders.

It turns raw order, item, payment, review, customer, product and seller tables
into a star schema, answers sales reports over it, and monitors the order
topic with Structured Streaming.  Every job is a DataFrame plan that Spark
partitions and shuffles; nothing is gathered on the driver.
"""

__version__ = "0.1.0"
