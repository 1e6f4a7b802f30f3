"""DataFrame-to-DataFrame operators over samples, grids, forecasts, nodes and prices."""
