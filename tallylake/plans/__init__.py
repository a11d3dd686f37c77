"""The batch jobs that move data through the lake: extract, curate, publish and refresh."""
