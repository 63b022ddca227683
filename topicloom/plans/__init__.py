"""Named reports. Each takes a session and the input locations, and returns a DataFrame.

The DuckDB statements in ``sql/`` define the same results independently, for the tests.
"""

from inspect import getmembers, isfunction

from topicloom.plans import (
    audiences,
    audits,
    catalog,
    profiles,
    publishing,
    serving,
    similarity,
    viewing,
)

#: Every public function of the modules above, by name.
REPORTS = {
    name: report
    for module in (
        publishing,
        viewing,
        catalog,
        profiles,
        audiences,
        serving,
        audits,
        similarity,
    )
    for name, report in getmembers(module, isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}
