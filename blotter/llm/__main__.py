"""Run a corpus query from the command line: ``python -m blotter.llm QUERY CORPUS [OUTPUT]``."""

from blotter.catalog import discover_jobs
from blotter.cli import main
from blotter.llm import queries

if __name__ == "__main__":
    main(known=discover_jobs(queries))
