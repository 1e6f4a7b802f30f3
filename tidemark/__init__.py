"""tidemark: capacity analytics over metric time series, as Spark DataFrame jobs.

Raw counters and gauges become regular 5-minute grids; the grids feed workload
and node sizing from peak and off-peak quantiles, per-series traffic forecasts,
scale-out signals and spot versus on-demand cost.  Every operator takes and
returns DataFrames and handles all series of a table in one Spark plan.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "sinks", "streaming"]
