"""Entry point for ``python -m fanpulse.llm``."""

from fanpulse.llm.cli import main

main()
