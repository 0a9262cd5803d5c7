"""Budget pacing and contextual-bandit learning for message campaigns, on Spark."""

__version__ = "0.1.0"
