"""Load plans: the batch jobs that write the warehouse's tables."""
