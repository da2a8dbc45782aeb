"""DataFrame-to-DataFrame steps of the lake, shared by batch jobs and streams."""
