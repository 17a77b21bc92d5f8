"""DataFrame -> DataFrame building blocks shared by batch queries and the stream."""
