"""Data quality checks that detect and quantify issues in the sources and the model."""
