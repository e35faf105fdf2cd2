"""End-to-end batch plans: reprocessing, loading, publishing and profiling."""
