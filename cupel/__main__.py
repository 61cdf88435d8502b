"""CLI entry point for ``python -m cupel`` and ``spark-submit``."""

from cupel.cli import main

raise SystemExit(main())
