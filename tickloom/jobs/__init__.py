"""Entry points for the collector's end-to-end jobs, which read sources and write targets."""
