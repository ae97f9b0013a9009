"""Run environments: production or test."""

from enum import StrEnum


class Environment(StrEnum):
    """Each environment has its own output folder, so test runs never overwrite production output."""

    PRODUCTION = "production"
    TEST = "test"
