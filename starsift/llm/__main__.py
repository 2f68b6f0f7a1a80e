"""Entry point for ``python -m starsift.llm``."""

from starsift.llm.cli import main

main()
