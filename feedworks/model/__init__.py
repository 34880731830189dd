"""The shop's business rules as DataFrame transformations, shared by batch and streaming jobs."""
