"""DataFrame transformations shared by the batch queries and the streaming jobs."""
