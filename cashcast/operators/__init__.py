"""DataFrame-to-DataFrame building blocks of the receivables pipeline."""
