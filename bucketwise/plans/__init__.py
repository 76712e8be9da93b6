"""Query plans over the retail and births tables, and the multi-step jobs."""
