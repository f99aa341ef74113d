"""Job definitions: their inputs and outputs for a run date, and how they are launched."""
