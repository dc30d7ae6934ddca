"""Export results to files, individually or as a batch with a summary."""
