"""starforge: a Spark-native results warehouse.

Loads raw football result, standings and player feeds, cleans and checks
them, builds a star schema with surrogate keys, keeps team history as a
Type 6 slowly changing dimension, logs and audits every run, and answers the
league's analytical questions. Every operator is a DataFrame transformation
that Spark plans and runs; nothing is collected to the driver except bounded
scalars such as a default date.
"""

__version__ = "0.1.0"
