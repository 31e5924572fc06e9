"""Entry point for the corpus jobs, run with `python -m claimscope.llm` or `spark-submit`."""

from claimscope.llm.jobs import main

raise SystemExit(main())
