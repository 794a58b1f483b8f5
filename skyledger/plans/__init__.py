"""The five report tables, and the batch jobs that load readings and keep the tables current."""
