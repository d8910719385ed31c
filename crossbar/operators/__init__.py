"""DataFrame-to-DataFrame building blocks: row windows, sweeps, calendar and interval operators."""
