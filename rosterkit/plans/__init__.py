"""Employee pipelines composed from the operators."""
