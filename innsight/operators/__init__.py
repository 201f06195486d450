"""DataFrame -> DataFrame steps: page reading and extraction, sweeps, history, catalog, hotels, requests."""
