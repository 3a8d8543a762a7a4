"""farewise: airfare observation analytics on Spark.

Landed search-API responses and flat offer records are flattened, validated and
merged into a keyed offer table, a per-destination roll-up and a run log; the
dashboard questions asked of that data are answered with DataFrame plans that
Catalyst optimises. Every job takes and returns DataFrames; paths come in as
arguments.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
