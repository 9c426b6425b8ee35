"""Jobs: end-to-end plans that read the input tables and run the operators."""
