"""Read inputs, publish outputs and store intermediate results on any Hadoop file system."""
