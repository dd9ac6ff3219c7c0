"""Registry of jobs by name, and the reference SQL for their expected results."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.models import demand, disputes, recommendations, segments
from tallyhouse.plans.accounts import changes, erasure, networks, promotions
from tallyhouse.plans.activity import (
    account_days,
    audience,
    campaigns,
    payloads,
    profiles,
    storage,
    timelines,
    traces,
)
from tallyhouse.plans.catalogue import browsing, content, embeddings, rollups, searches
from tallyhouse.plans.orders import extracts, rankings, reports
from tallyhouse.plans.partners import order_files
from tallyhouse.plans.sales import baskets, ledger, loyalty, quality, revenue
from tallyhouse.streaming import (
    deadlines,
    health,
    ingestion,
    journeys,
    purchases,
    traffic,
)

Job = Callable[..., DataFrame]

_MODULES = (
    *(reports, extracts, rankings),
    *(
        profiles,
        audience,
        account_days,
        timelines,
        campaigns,
        payloads,
        storage,
        traces,
    ),
    *(changes, erasure, networks, promotions),
    *(content, rollups, searches, browsing, embeddings),
    *(revenue, ledger, baskets, loyalty, quality),
    order_files,
    *(traffic, health, ingestion, journeys, purchases, deadlines),
    *(disputes, segments, recommendations, demand),
)


def _is_job(name: str, member: object, module_name: str) -> bool:
    is_public_function = (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
    )
    return is_public_function and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "data_dir",
    ]


# A job is a public function defined in one of these modules whose first parameters are (spark, data_dir).
JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(name, member, module.__name__)
}


def requires_store(job: Job) -> bool:
    """Check whether the job takes a ``store`` directory parameter."""
    return "store" in inspect.signature(job).parameters


def expected_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for the job's result with default options.

    The query reads views named after the input tables. Returns None if the result can't be expressed in SQL, as
    with estimates and models.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
