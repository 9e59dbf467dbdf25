"""Entity resolution: identify master records that refer to the same person."""
