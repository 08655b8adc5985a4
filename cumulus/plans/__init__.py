"""Jobs that store tables, and named queries over a folder of input tables."""
