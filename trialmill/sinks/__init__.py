"""Output writers. They never overwrite or delete output from an earlier run."""
