"""Storage layer: scratch space, warehouse tables and date-partitioned file outputs."""
