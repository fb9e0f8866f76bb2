"""Build typed address histories, detect changes and publish the results."""
