"""The jobs of the library that carry reference SQL, found by naming convention."""

from __future__ import annotations

import importlib

MODULES = ["starmart.plans.reports", "starmart.plans.enrich", "starmart.plans.analytics", "starmart.plans.audits",
           "starmart.plans.profiling", "starmart.plans.dimensions",
           "starmart.plans.lake", "starmart.plans.screening", "starmart.streaming.arrivals"]

# Jobs that write tables or replay a stream: checked once at sf0.01, not on every table folder.
SLOW = {"stage_monthly_extracts", "conform_june_batch", "load_arrivals_fact", "load_arrivals_incremental",
        "dedupe_arrivals", "build_lake", "publish_tables", "validate_lake", "stream_arrivals_batches",
        "streaming_arrivals_by_month", "streaming_daily_port_counts"}


def jobs_with_sql() -> dict[str, tuple[object, str]]:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            job = getattr(module, attr[:-4].lower(), None)
            if callable(job):
                found[attr[:-4].lower()] = (job, getattr(module, attr))
    return found
