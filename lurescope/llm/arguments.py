"""Refusing settings that have no meaning, before any job starts."""

from __future__ import annotations


def require_positive(**settings: float) -> None:
    """Every setting has to be above 0."""
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be above 0, not {value}")


def require_below(limit: float, **settings: float) -> None:
    """Every setting has to be at least 0 and less than ``limit``."""
    for name, value in settings.items():
        if not 0 <= value < limit:
            raise ValueError(
                f"{name} must be at least 0 and below {limit}, not {value}"
            )


def require_between(low: float, high: float, **settings: float) -> None:
    """Every setting has to lie between ``low`` and ``high``, both included."""
    for name, value in settings.items():
        if not low <= value <= high:
            raise ValueError(f"{name} must be from {low} to {high}, not {value}")
