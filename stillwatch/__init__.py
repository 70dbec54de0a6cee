"""Motion detection for fleets of fixed cameras, as Spark batch and streaming jobs."""

from stillwatch.runtime import build_session
from stillwatch.settings import Background, DetectionSettings

__all__ = ["Background", "DetectionSettings", "build_session"]
