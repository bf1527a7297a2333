"""Column profiling, type inference, validation and schema drift detection for export files."""
