"""CLI entry point for ``python -m modelward.llm``: list the corpus jobs, or run one."""

from modelward.cli import main
from modelward.llm import jobs

raise SystemExit(main(jobs={name: getattr(jobs, name) for name in jobs.__all__}))
