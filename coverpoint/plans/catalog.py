"""Registry of all jobs, keyed by name."""

import inspect

from coverpoint.plans import (
    covering,
    fitting,
    ingest,
    models,
    neighbors,
    scoring,
    streams,
    summaries,
)

JOBS = {
    name: job
    for module in (
        ingest,
        fitting,
        summaries,
        covering,
        scoring,
        neighbors,
        models,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
