"""Data-quality checks on raw extracts, processed rows and published models."""
