"""Run the service until it is stopped, or until all waiting records are read.

    python -m nearfield.streaming service.properties

:mod:`nearfield.streaming.launch` describes the settings file.  The session is the one that
``spark-submit`` provides, or a local one when run directly.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from nearfield.streaming import launch


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m nearfield.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("settings", help="path of a file of key=value lines")
    path = parser.parse_args(argv).settings
    launch.read_settings(path)  # before a session is started for nothing
    launch.launch(SparkSession.getActiveSession() or SparkSession.builder.getOrCreate(), path).wait()


if __name__ == "__main__":
    main()
