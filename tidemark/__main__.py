"""Run one batch report over a data folder and write its result as Parquet, or a topic job.

    python -m tidemark <report> <data_dir> <out_dir>
    python -m tidemark stream <job> --help

``<report>`` names a function of :mod:`tidemark.plans` taking
``(spark, data_dir)``, for example ``partition_offset_gaps`` or
``parse_xml_tolerant``. ``<out_dir>`` must not exist yet.
``python -m tidemark --list`` prints them.
"""

from __future__ import annotations

import inspect
import sys

from tidemark.plans import audit_reports, commit_reports, file_reports, history_reports, record_jobs, topic_reports
from tidemark.plans import warehouse_reports
from tidemark.streaming import commands

_MODULES = [topic_reports, commit_reports, warehouse_reports, file_reports, record_jobs, audit_reports,
            history_reports]


def reports() -> dict:
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == module.__name__ and not name.startswith("_") and rest_optional
                    and [p.name for p in params[:2]] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    if argv[:1] == ["stream"]:
        return commands.main(argv[1:])
    known = reports()
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(known)))
        return 0
    if len(argv) != 3 or argv[0] not in known:
        print(__doc__, file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"tidemark-{argv[0]}").getOrCreate()
    known[argv[0]](spark, argv[1]).write.parquet(argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
