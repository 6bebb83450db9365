"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starsift.plans import (
    affinity,
    audiences,
    building_blocks,
    charts,
    cleaning,
    estimates,
    learning,
    opinions,
    ratings,
    reports,
    reviews,
    trends,
    upkeep,
    vocabulary,
)

_PLAN_MODULES = (
    ratings,
    charts,
    audiences,
    trends,
    affinity,
    cleaning,
    reviews,
    opinions,
    vocabulary,
    estimates,
    learning,
    upkeep,
    reports,
    building_blocks,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_plan_sql(name: str) -> str | None:
    """Return the SQL query equivalent to the named plan, or ``None`` if it has none."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
