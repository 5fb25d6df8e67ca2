"""Input schemas, readers and the loading jobs that clean raw files into typed tables."""
