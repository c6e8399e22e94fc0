"""The data model, defined as DataFrame transformations shared by batch and streaming jobs."""
