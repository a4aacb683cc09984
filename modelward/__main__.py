"""CLI entry point for ``python -m modelward`` and ``spark-submit``."""

from modelward.cli import main

raise SystemExit(main())
