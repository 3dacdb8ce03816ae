"""Data sources and sinks: storage folders, input files and warehouse tables."""
