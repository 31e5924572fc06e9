"""CLI entry point for `python -m claimscope` and `spark-submit`."""

from claimscope.cli import main

raise SystemExit(main())
