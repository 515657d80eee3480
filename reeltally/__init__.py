"""Movie analytics on Spark: build reports, scorecards and leaderboards from raw CSV exports."""

__version__ = "0.1.0"
