"""fleetscope: cost, configuration and telemetry analytics for compute fleets, on Spark."""

__version__ = "0.1.0"
