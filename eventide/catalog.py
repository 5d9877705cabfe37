"""Catalog of the named jobs and of the SQL that states their results.

A job is a public function of ``(spark, root)`` in one of the job modules, and goes by
the function's name.  ``REFERENCE_SQL`` maps a job's name to DuckDB SQL over the input
tables (views named after them) that returns the same rows, for the jobs whose result
SQL can state: the constant named after the job, or the one given in ``SAME_RESULT``.
"""

import inspect

from eventide.plans import ads, clickstream, events_sql, logins, marketing, orders, sensors, sensors_sql, words
from eventide.streaming import jobs, payments, profiles
from eventide.streaming import sensors as live_sensors

JOBS = {name: fn for module in (words, clickstream, ads, logins, marketing, orders, sensors, jobs, payments, profiles, live_sensors)
        for name, fn in vars(module).items()
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]}

# Jobs that return what another one does.
SAME_RESULT = {
    "keyed_process_function": "order_timeout_stream",
    "payment_receipt_window_join_stream": "payment_receipt_window_join",
    "payment_receipt_interval_join_stream": "payment_receipt_interval_join",
    "switch_control_stream": "switch_controlled_readings",
    "late_reading_stream": "late_reading_side_output",
    "sensor_changelog_stream": "retract_changelog_sums",
}

_SQL = {name.removesuffix("_SQL").lower(): text for module in (events_sql, sensors_sql)
        for name, text in vars(module).items() if name.endswith("_SQL")}
REFERENCE_SQL = {job: _SQL[SAME_RESULT.get(job, job)] for job in JOBS if SAME_RESULT.get(job, job) in _SQL}
