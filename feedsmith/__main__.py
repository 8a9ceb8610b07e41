"""Run a write job: ``python -m feedsmith JOB --tables DIR --out DIR``."""

from .jobs import main

main()
