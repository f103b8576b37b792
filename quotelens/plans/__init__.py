"""Job definitions that apply operators to the input tables, persist the outputs and handle restarts."""
