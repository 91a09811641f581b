"""Build and analyse a panel dataset by year, state and crop from raw farm statistics with Spark."""

from furrow.study import Scope

__all__ = ["Scope"]
